"""Broadcast only behind a size check, and writes dealt by size.

A dimension (catalog roles, inventory, model table) is broadcast when a cheap
count proves it small; beyond the bound the join stays a shuffle join, which
adaptive execution may still turn into a broadcast once it sees real sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bounds that keep a broadcast to some tens of megabytes: roles are a handful
# of short strings, an inventory row is about 200 bytes, a model row a few hundred.
MAX_ROLE_ROWS = 200_000
MAX_INVENTORY_ROWS = 200_000
MAX_MODEL_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_by_key(df: DataFrame, key) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into the session's shuffle-partition
    count before a compute-heavy per-group Python step. With an explicit
    count adaptive execution keeps every partition instead of coalescing
    small shuffle outputs into one task, so groups (series) are fitted in
    parallel; the grouped step then reuses this partitioning."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for the writes of a micro-batch. A stream with state
    runs without it, and Spark then ignores ``rebalance`` hints. The micro-batch
    is planned before its sink is called, so its state isn't touched."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
