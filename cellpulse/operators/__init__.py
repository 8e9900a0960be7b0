"""DataFrame -> DataFrame building blocks shared by batch and streaming jobs:
catalog roles, KPI aggregation and enrichment, JSON codecs, series profiling
and preparation, detectors, error rules, dashboard panels and revision reads."""
