"""Loading the metrics topic into the serving store.

Each micro-batch is merged into the hour partitions it touches: of a KPI's
revisions only those newer than the stored one are added, and reads take the
last. What is stored depends on the messages alone, so other triggers, a
repeated micro-batch or a new start from the first message change nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from cellpulse.functions.time import hour_key
from cellpulse.operators.revisions import ORDER, read_revisions, with_time_and_place
from cellpulse.operators.serving import latest_revision
from cellpulse.schemas import KPI_FIELDS, KPI_RECORD
from cellpulse.streaming.kpi_stream import start_stream

_PLACE = [StructField("partitionId", IntegerType()), StructField("msgOffset", LongType())]
QUARANTINE = StructType([*_PLACE, StructField("value", BinaryType())])
REVISIONS = StructType(
    [StructField("key", BinaryType()), *_PLACE, *KPI_RECORD.fields]
    + [StructField("startTimeTS", TimestampType()), StructField("location", StringType())]
)
_STORE = StructType([*REVISIONS.fields, StructField("hour", StringType())])


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_revisions(kpis: DataFrame, store: str) -> None:
    """Add the revisions that are newer than the stored ones of their KPIs. The
    key names a KPI's start time, so all its revisions lie in one hour."""
    spark = kpis.sparkSession
    last = latest_revision(kpis, key=["key"], order=ORDER).withColumn("hour", hour_key(F.col("startTimeTS")))
    hours = [r["hour"] for r in last.select("hour").distinct().collect()]
    if not hours:
        return
    # only the partitions and columns that matter are read
    known = _stored(spark, store, _STORE).where(F.col("hour").isin(hours))
    known = known.groupBy("hour", F.col("key").alias("known")).agg(F.max(F.struct(*ORDER)).alias("newest"))
    newer = last.join(known.drop("hour"), F.col("key") == F.col("known"), "left").where(
        F.col("newest").isNull() | (F.struct(*ORDER) > F.col("newest"))
    )
    newer = newer.select(*_STORE.fieldNames())
    newer.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(store)


def quarantine_messages(messages: DataFrame, path: str) -> None:
    """Add the messages that aren't in the quarantine table yet."""
    known = _stored(messages.sparkSession, path, QUARANTINE).select("partitionId", "msgOffset")
    new = messages.dropDuplicates(["partitionId", "msgOffset"]).join(known, ["partitionId", "msgOffset"], "left_anti")
    if not new.isEmpty():
        new.select(*QUARANTINE.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def run_metrics_loader(
    messages: DataFrame, store: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load a stream of keyed KPI messages: the last revision of each KPI into
    ``store``, bad messages as they came into ``quarantine``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        decoded = read_revisions(batch).persist()
        merge_revisions(with_time_and_place(decoded.where("NOT bad").select("key", *ORDER, *KPI_FIELDS)), store)
        quarantine_messages(decoded.where("bad"), quarantine)
        decoded.unpersist()

    return start_stream(messages, load, checkpoint, "append", trigger, "metrics_loader")


def read_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Each KPI's last revision. ``hour`` filters reach the stored partitions."""
    return latest_revision(_stored(spark, store, _STORE), key=["key", "hour"], order=ORDER)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, QUARANTINE)
