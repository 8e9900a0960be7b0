"""Compaction of the serving store's closed hours.

Every micro-batch adds files to the hours it touches. Once an hour is closed,
it is written again with only the last revision of each record, in files of the
usual size. A log entry then puts the new version in place of all batches up to
the last one it holds; readers go by the log, so they see either version and
never both. Revisions of later batches are read along with it. Replaced files
stay until the storage's own clean-up removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.operators.serving import latest_revision
from cellpulse.operators.sizing import bounded_broadcast
from cellpulse.sources.serving import COMPACTIONS, MAX_HOURS, read_serving

HOUR_MS = 3_600_000


def compact_hours(
    spark: SparkSession, path: str, schema: StructType, now_ms: int, key: Sequence[str], order: Sequence[str]
) -> None:
    """Write the hours that ended by ``now_ms`` again with the last revision of
    each ``key`` by ``order``. Hours without new batches stay as they are."""
    rows = read_serving(spark, path, schema)
    end = F.unix_millis(F.to_timestamp("hour", "yyyy.MM.dd.HH")) + HOUR_MS
    version = f"compacted-{uuid.uuid4().hex}"
    hours = (
        rows.where(end <= now_ms)
        .groupBy("hour")
        .agg(F.max("batch").alias("upto"), F.max(~F.col("attempt").startswith("compacted-")).alias("new"))
        .where("new")
        .select("hour", "upto", F.lit(version).alias("version"))
        .checkpoint()  # the same hours are written and logged
    )
    if hours.isEmpty():
        return
    last = latest_revision(rows.join(bounded_broadcast(hours, MAX_HOURS), "hour"), key=[*key, "hour"], order=order)
    last = last.withColumn("batch", F.col("upto")).withColumn("attempt", F.col("version"))
    last = last.select(*schema.fieldNames())
    last.hint("rebalance", "hour").write.mode("append").partitionBy("hour", "batch", "attempt").parquet(path)
    hours.coalesce(1).write.mode("append").parquet(f"{path}/{COMPACTIONS}")


def hour_sizes(rows: DataFrame) -> DataFrame:
    """Records and sum of values of every event hour (its start in epoch ms)."""
    start = F.col("startTime") - F.pmod("startTime", F.lit(HOUR_MS))
    return rows.groupBy(start.alias("hour")).agg(
        F.count("*").alias("documents"), F.sum("kpiValue").cast("decimal(38,3)").alias("value_sum")
    )
