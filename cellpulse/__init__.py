"""cellpulse: mobile-network KPI computation and anomaly detection on Spark.

Raw cell counters, in batch or as a stream, become 15-minute KPIs defined by a
catalog table and enriched with site inventory. KPI histories are profiled,
filled, split and standardised per series; anomaly detectors are trained and
applied for every series at once; dashboard queries (averages, top-k, trends,
map grids, chained controls) run over the hour-partitioned serving store.

Sub-packages:

- ``functions``: column expressions (time conversion, KPI formula, geo tiles).
- ``sources``: readers and writers (tables, files, topics, dimensions,
  serving store, model store).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: named jobs and queries that read the tables of a data folder.
- ``streaming``: Structured Streaming jobs built from the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
