"""Saved views: what each user chose to see, applied to all rows at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.dashboards import OTHER, VALUE
from cellpulse.operators.sizing import bounded_broadcast

#: Lists of a saved view and the columns they choose from, the choosiest first.
SELECTIONS = {
    "neIds": "neId",
    "locationIds": "locationId",
    "cityNames": "cityName",
    "kpiNames": "kpiName",
    "categories": "category",
}
MAX_VIEW_ROWS = 100_000


def match_views(rows: DataFrame, views: DataFrame, selections: Mapping[str, str]) -> DataFrame:
    """Every row once for each view that admits it, with its ``viewId``.

    A list admits the values it holds, exactly as written; a NULL or empty one
    admits all, one of only NULLs none. Each view is looked up by the entries
    of its first filled list, and the other lists are checked on what that
    finds; so rows meet only views that name them, and those without lists."""

    def filled(name: str) -> Column:
        return F.size(name) > 0

    def entry(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), value.alias("_value"))

    def entries(name: str) -> Column:
        return F.transform(F.array_distinct(F.array_compact(name)), lambda value: entry(name, value))

    everything = entry("", F.lit(""))
    first = F.coalesce(*[F.when(filled(name), entries(name)) for name in selections], F.array(everything))
    wanted = bounded_broadcast(views.select("*", F.inline(first)), MAX_VIEW_ROWS)
    offered = F.array(everything, *[entry(name, F.col(column)) for name, column in selections.items()])
    found = rows.select("*", F.inline(offered)).join(wanted, ["_kind", "_value"])
    for name, column in selections.items():
        found = found.where(F.coalesce(~filled(name), F.lit(True)) | F.array_contains(name, F.col(column)))
    return found.select("viewId", *rows.columns, *[c for c in views.columns if c not in {"viewId", *selections}])


def view_boards(docs: DataFrame, views: DataFrame, group: str = "cityName", k: int = 10) -> DataFrame:
    """For every view, the average KPI value of its documents (rank 0), its
    ``k`` groups with the highest average (ties by name) and one 'Other' row
    for the remaining groups. ``fromTime`` and ``toTime`` are inclusive, a NULL
    one is open. Documents without a value don't count; those without a group
    count at rank 0 only."""
    needed = ["startTimeTS", VALUE, *SELECTIONS.values()]
    seen = match_views(
        docs.where(F.col(VALUE).isNotNull()).select(*dict.fromkeys([*needed, group])),
        views.select("viewId", "fromTime", "toTime", *SELECTIONS),
        SELECTIONS,
    ).where(
        (F.col("fromTime").isNull() | (F.col("startTimeTS") >= F.col("fromTime")))
        & (F.col("toTime").isNull() | (F.col("startTimeTS") <= F.col("toTime")))
    )
    groups = seen.groupBy("viewId", F.col(group).alias("label")).agg(
        F.sum(VALUE).alias("sum"), F.count(F.lit(1)).alias("documents")
    )
    average = F.try_divide(F.sum("sum").cast("double"), F.sum("documents").cast("double")).alias("kpi_average")
    documents = F.coalesce(F.sum("documents"), F.lit(0)).alias("documents")
    whole = (
        views.select("viewId")
        .join(groups, "viewId", "left")
        .groupBy("viewId")
        .agg(F.lit(0).alias("rank"), F.lit("All").alias("label"), average, documents)
    )
    best_first = Window.partitionBy("viewId").orderBy((F.col("sum").cast("double") / F.col("documents")).desc(), "label")
    place = F.least(F.row_number().over(best_first), F.lit(k + 1))
    ranked = (
        groups.where(F.col("label").isNotNull())
        .withColumn("rank", place)
        .withColumn("label", F.when(F.col("rank") <= k, F.col("label")).otherwise(OTHER))
        .groupBy("viewId", "rank", "label")
        .agg(average, documents)
    )
    return whole.unionByName(ranked)
