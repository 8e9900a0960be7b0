"""Checks of counter delivery and of the KPI catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.audit import catalog_audit, delivery_audit
from cellpulse.sources.tables import read_table


def counter_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported, missing and repeated readings of every element and day."""
    return delivery_audit(
        read_table(spark, data_dir, "counter_readings"), read_table(spark, data_dir, "element_inventory")
    )


def formula_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which formulas of the catalog find their counters, and which nearly do."""
    return catalog_audit(
        read_table(spark, data_dir, "kpi_catalog"), read_table(spark, data_dir, "counter_readings")
    )
