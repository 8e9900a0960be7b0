"""Profiling and preparation of every KPI series of the history export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import series as S
from cellpulse.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_history")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with row count, value count and label."""
    return S.series_overview(_history(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics per series."""
    return S.describe_series(_history(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per series with sketch quartiles."""
    return S.describe_series_approx(_history(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram per series."""
    return S.histogram(_history(spark, data_dir), bins=30)


def box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per series."""
    return S.box_stats(_history(spark, data_dir))


def nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL profile per series."""
    return S.null_profile(_history(spark, data_dir))


def fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether NULLs survive gap filling, per series."""
    return S.fill_check(_history(spark, data_dir))


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five percent of every series."""
    return S.head_fraction(_history(spark, data_dir))


def interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with NULLs filled linearly in time."""
    return S.interpolate(_history(spark, data_dir)).drop("n")


def split_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test part of every row."""
    return S.split(_history(spark, data_dir))


def standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation rows with their z-scores."""
    return S.zscore(_history(spark, data_dir)).select("neId", "kpiName", "position", "split", "kpiValue", "z")


def windows_of_96(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 96-step runs of z within train and validation parts."""
    z = S.zscore(_history(spark, data_dir))
    return S.sequences(z, steps=96).select(
        "neId", "kpiName", "split", "first_position", "first_startTime", F.col("z")
    )
