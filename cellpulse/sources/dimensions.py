"""Keyed dimension tables: the KPI catalog and the site inventory.

``load_dimension`` checks the primary key with one aggregate before anything
is written (a NULL or repeated key fails the load and names the key), then
writes the table to its store. ``read_dimension`` reads it back and restores
the wire spelling of the columns, whatever case the store folded them to
(databases fold unquoted identifiers, e.g. to lower case).

Stores: a Parquet table at a path (the primary key is recorded next to the
data), or a JDBC table whose URL, name and connection properties come from
the caller and are never stored here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.schemas import CATALOG, INVENTORY


class DimensionKeyError(ValueError):
    """A NULL or repeated primary key."""


@dataclass(frozen=True)
class ParquetStore:
    path: str
    fold_case: bool = True


@dataclass(frozen=True)
class JdbcStore:
    url: str
    table: str
    properties: dict = field(default_factory=dict)


def check_primary_key(df: DataFrame, pk: str) -> None:
    """Raise ``DimensionKeyError`` naming ``pk`` when a key is NULL or
    repeated. Only the first offending key reaches the driver."""
    bad = (
        df.groupBy(F.col(pk).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("key").isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        key, n = bad[0]["key"], bad[0]["n"]
        what = "NULL" if key is None else f"repeated ({n} rows)"
        raise DimensionKeyError(f"primary key {pk} is {what}: {key!r}")


def load_dimension(df: DataFrame, pk: str, store: ParquetStore | JdbcStore) -> None:
    """Check the primary key, then create and fill the table."""
    check_primary_key(df, pk)
    if isinstance(store, JdbcStore):
        df.write.mode("errorifexists").jdbc(store.url, store.table, properties=dict(store.properties))
        return
    out = df.toDF(*[c.lower() for c in df.columns]) if store.fold_case else df
    out.write.mode("errorifexists").parquet(f"{store.path}/data")
    meta = json.dumps({"primary_key": pk.lower() if store.fold_case else pk})
    df.sparkSession.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{store.path}/_key")


def read_dimension(spark: SparkSession, store: ParquetStore | JdbcStore, schema: StructType) -> DataFrame:
    """Read a dimension back with the columns and types of ``schema``."""
    if isinstance(store, JdbcStore):
        raw = spark.read.jdbc(store.url, store.table, properties=dict(store.properties))
    else:
        raw = spark.read.parquet(f"{store.path}/data")
    by_folded = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(f"`{by_folded[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def load_catalog(df: DataFrame, store: ParquetStore | JdbcStore) -> None:
    load_dimension(df.select(*CATALOG.fieldNames()), "kpiId", store)


def load_inventory(df: DataFrame, store: ParquetStore | JdbcStore) -> None:
    load_dimension(df.select(*INVENTORY.fieldNames()), "neId", store)
