"""Structured Streaming jobs built from the batch operators: KPI revisions in
update mode, the watermarked append variant, stateless scoring and the
serving loaders."""
