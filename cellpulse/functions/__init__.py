"""Column expressions shared by batch and streaming jobs. All are built-in
Spark expressions, so they stay inside whole-stage code generation."""
from cellpulse.functions.text import series_label

__all__ = [
    "series_label",
]
