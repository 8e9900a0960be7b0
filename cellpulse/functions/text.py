"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_label(ne_id: Column, kpi_name: Column) -> Column:
    """Short display label: first three characters of the element id in lower
    case, ``_``, then the KPI name in lower case. Not unique, so never a key."""
    return F.concat(F.lower(F.substring(ne_id, 1, 3)), F.lit("_"), F.lower(kpi_name))
