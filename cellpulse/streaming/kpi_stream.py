"""Streaming KPI job: counters -> running 15-minute KPI totals -> revisions.

The stream uses the batch operators unchanged: catalog-role join, partial
and final sums keyed by window and KPI, then the inventory join. Without a
watermark the job runs in update mode: each trigger emits, for every key
that changed, a revision with the totals of all rows read so far, so late
counters revise old windows and state is never evicted. With a watermark the
job runs in append mode: state is bounded, each window is emitted once after
the watermark passes its end, and later counters are dropped.

Offsets and aggregation state live in the checkpoint folder, so a stopped
query resumes without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.kpi import WINDOW_MS, kpi_value
from cellpulse.functions.time import epoch_ms, event_time
from cellpulse.operators.catalog import DEN, NUM, counter_roles
from cellpulse.operators.kpi import enrich, match_counters, windowed_kpis
from cellpulse.schemas import COUNTER_FIELDS, KPI_BASE, KPI_KEY

KPI_TRIGGER = {"processingTime": "60 seconds"}
# Aggregation state without a watermark grows with every window ever seen;
# RocksDB keeps it on local disk with bounded memory and checkpoints
# incrementally, where the default store holds all state on the JVM heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each micro-batch then saves what it changed; whole snapshots follow in the background.
STATE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def kpi_updates(counters: DataFrame, catalog: DataFrame, inventory: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Update-mode KPI revisions of a counter stream (no watermark)."""
    return enrich(windowed_kpis(counters, catalog, window_ms), inventory)


def kpi_closed_windows(
    counters: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    watermark: str = "15 minutes",
    window: str = "15 minutes",
) -> DataFrame:
    """Append-mode KPIs: a window is emitted once, in the first micro-batch whose
    watermark has reached its end, and readings of later ones are dropped. The
    watermark follows the readings that belong to a KPI, ``watermark`` behind
    the latest one of all earlier micro-batches; others don't move it."""
    readings = counters.select(*COUNTER_FIELDS).where(F.col("startTime").isNotNull())
    matched = match_counters(readings, counter_roles(catalog))
    matched = matched.withColumn("eventTime", event_time(F.col("startTime"))).withWatermark("eventTime", watermark)
    value = F.col("counterValue").cast("decimal(20,0)")
    keys = [k for k in KPI_KEY if k != "startTime"]
    sums = matched.groupBy(F.window("eventTime", window).alias("w"), *keys).agg(
        F.sum(F.when(F.col("operator") == NUM, value)).alias("num"),
        F.sum(F.when(F.col("operator") == DEN, value)).alias("den"),
    )
    kpis = sums.select(
        *[
            epoch_ms(F.col("w.start")).alias("startTime")
            if f.name == "startTime"
            else kpi_value(F.col("unit"), F.col("num"), F.col("den")).alias("kpiValue")
            if f.name == "kpiValue"
            else F.col(f.name)
            for f in KPI_BASE.fields
        ]
    )
    return enrich(kpis, inventory)


def start_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_store: str | None = ROCKSDB_STATE,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and a checkpoint folder.
    ``trigger`` defaults to one micro-batch every 60 seconds; pass
    ``{"availableNow": True}`` to process what is there and stop. The state
    store provider is recorded in the checkpoint at the first start, so keep
    ``state_store`` the same for the life of a checkpoint."""
    if state_store:
        df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
        df.sparkSession.conf.set(STATE_CHANGES, "true")
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or KPI_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
