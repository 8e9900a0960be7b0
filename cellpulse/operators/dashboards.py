"""Dashboard operators over KPI and anomaly documents of the serving store.

Every panel is ``filters -> one aggregate``: the value-exists filter, the
chained controls (OR within a control, AND across), and the time range on
``startTimeTS`` (plus the matching ``hour`` predicate when the store is
hour-partitioned, so whole partitions are pruned).

Top-k panels never rank with a global window: the k best groups come from
``orderBy(...).limit(k)`` (a per-partition top-k merged on the driver, k rows
at most), and the remaining groups are folded into one 'Other' row by an
aggregate over the groups that are not in that bounded list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.geo import tile_x, tile_y
from cellpulse.functions.time import hour_key

OTHER = "Other"
VALUE = "kpiValue"
TS = "startTimeTS"


def _ts(value: str | datetime) -> Column:
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return F.lit(value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    return F.lit(value).cast("timestamp")


def parse_utc(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)


def mean_of(column: str) -> Column:
    """Mean at full double precision: the exact decimal sum over the count
    (``avg`` of a DECIMAL(38,3) keeps only seven decimals)."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))


def with_value(df: DataFrame) -> DataFrame:
    """Dashboard-wide filter: ``kpiValue`` exists."""
    return df.where(F.col(VALUE).isNotNull())


def slice_by(df: DataFrame, selections: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Control selections: values OR within a control, controls AND together;
    an empty or missing selection means every value, NULL included. Text
    matches exactly."""
    for column, values in (selections or {}).items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


def time_range(df: DataFrame, start: str | datetime, end: str | datetime, ts: str = TS) -> DataFrame:
    """Inclusive time filter; on an hour-partitioned store the same range is
    also stated on ``hour`` so that partitions outside it are never read."""
    out = df.where(F.col(ts).between(_ts(start), _ts(end)))
    if "hour" in df.columns:
        lo, hi = parse_utc(start), parse_utc(end)
        out = out.where(
            F.col("hour").between(lo.strftime("%Y.%m.%d.%H"), hi.strftime("%Y.%m.%d.%H"))
        )
    return out


def panel_input(
    df: DataFrame,
    start: str | datetime,
    end: str | datetime,
    selections: Mapping[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """The documents a panel sees: value exists, controls, time range."""
    return slice_by(time_range(with_value(df), start, end), selections)


def kpi_average(df: DataFrame) -> DataFrame:
    """One row: mean kpiValue (NULL when empty) and the number of documents."""
    return df.agg(
        mean_of(VALUE).alias("kpi_average"),
        F.count(F.lit(1)).alias("documents"),
    )


def _group_totals(df: DataFrame, group: str) -> DataFrame:
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.sum(VALUE).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_avg", F.col("_sum").cast("double") / F.col("_n"))
    )


def top_k_groups(df: DataFrame, group: str, k: int) -> DataFrame:
    """The k groups with the highest average kpiValue (ties by name in binary
    order): at most k rows, from a per-partition top-k."""
    return _group_totals(df, group).orderBy(F.col("_avg").desc(), F.col(group).asc()).limit(k)


def top_groups(df: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Groups ranked by average kpiValue (highest first, ties by name in
    binary order); ranks 1..k by name, and one 'Other' row at rank k + 1
    averaging all documents of the remaining groups, when any remain. NULL
    groups are left out."""
    groups = _group_totals(df, group)
    top = groups.orderBy(F.col("_avg").desc(), F.col(group).asc()).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("_avg").desc(), F.col(group).asc())).alias("rank"),
        F.col(group).alias("label"),
        F.col("_avg").alias("kpi_average"),
        F.col("_n").alias("documents"),
    )
    rest = groups.join(F.broadcast(top.select(group)), group, "left_anti").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )
    other = rest.where(F.col("_n") > 0).select(
        F.lit(k + 1).alias("rank"),
        F.lit(OTHER).alias("label"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("kpi_average"),
        F.col("_n").alias("documents"),
    )
    return ranked.unionByName(other).withColumn("rank", F.col("rank").cast("int"))


def bucket_of(ts: Column, start: datetime, minutes: int) -> Column:
    """Start of the ``minutes``-long bucket, counted from ``start``, holding ``ts``."""
    start_us = int(start.timestamp() * 1_000_000)
    width = minutes * 60 * 1_000_000
    offset = F.floor((F.unix_micros(ts) - F.lit(start_us)) / F.lit(width))
    return F.timestamp_micros(F.lit(start_us) + offset * F.lit(width))


def bucket_spine(start: datetime, buckets: int, minutes: int) -> Column:
    """Array of the ``buckets`` bucket starts of a time range."""
    first = _ts(start)
    return F.sequence(
        first,
        first + F.expr(f"INTERVAL {(buckets - 1) * minutes} MINUTES"),
        F.expr(f"INTERVAL {minutes} MINUTES"),
    )


def _range_buckets(start: str | datetime, end: str | datetime, minutes: int) -> tuple[datetime, int]:
    lo, hi = parse_utc(start), parse_utc(end)
    width = timedelta(minutes=minutes)
    return lo, int((hi - lo) // width) + 1


def trend(
    df: DataFrame,
    start: str | datetime,
    end: str | datetime,
    minutes: int = 15,
    by: Sequence[str] = (),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Average kpiValue and document count per time bucket (and per ``by``
    columns); every bucket of the range gets a row, empty ones with a NULL
    average and a zero count, never filled. ``labels`` lists the ``by``
    values that get a full row of buckets (default: those present)."""
    lo, n = _range_buckets(start, end, minutes)
    by = list(by)
    sums = (
        df.withColumn("bucket", bucket_of(F.col(TS), lo, minutes))
        .groupBy(*by, "bucket")
        .agg(mean_of(VALUE).alias("kpi_average"), F.count(F.lit(1)).alias("documents"))
    )
    if labels is None:
        labels = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    spine = labels.select(*by, F.explode(bucket_spine(lo, n, minutes)).alias("bucket"))
    return spine.join(sums, [*by, "bucket"], "left").select(
        *by, "bucket", "kpi_average", F.coalesce("documents", F.lit(0)).alias("documents")
    )


def top_trends(
    df: DataFrame,
    group: str,
    start: str | datetime,
    end: str | datetime,
    k: int = 10,
    minutes: int = 15,
) -> DataFrame:
    """Trends of the k groups with the highest overall average, plus one
    'Other' trend for every remaining document. The label set comes from the
    aggregated groups (k rows, plus 'Other' when more groups exist), so the
    documents are scanned once for ranking and once for the trend."""
    docs = df.where(F.col(group).isNotNull())
    groups = _group_totals(docs, group)
    top = groups.orderBy(F.col("_avg").desc(), F.col(group).asc()).limit(k).select(
        group, F.lit(True).alias("_top")
    )
    labelled = docs.join(F.broadcast(top), group, "left").withColumn(
        "label", F.when(F.col("_top"), F.col(group)).otherwise(F.lit(OTHER))
    )
    others = groups.agg(F.count(F.lit(1)).alias("_g")).where(F.col("_g") > k).select(F.lit(OTHER).alias("label"))
    labels = top.select(F.col(group).alias("label")).unionByName(others)
    return trend(labelled, start, end, minutes, by=["label"], labels=labels).select(
        "label", "bucket", "kpi_average"
    )


def anomaly_markers(df: DataFrame, start: str | datetime, end: str | datetime, minutes: int = 15) -> DataFrame:
    """Anomalies per bucket over all documents of the range; this layer
    ignores the controls and the value filter."""
    lo, _ = _range_buckets(start, end, minutes)
    return (
        time_range(df, start, end)
        .where(F.col("anomaly"))
        .withColumn("bucket", bucket_of(F.col(TS), lo, minutes))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("anomalies"))
    )


def within_bounds(df: DataFrame, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> DataFrame:
    """Documents inside the map box, edges included; NULL coordinates out."""
    return df.where(
        F.col("latitude").cast("double").between(*lat_range)
        & F.col("longitude").cast("double").between(*lon_range)
    )


def geo_grid(df: DataFrame, zoom: int) -> DataFrame:
    """Average kpiValue per Web-Mercator tile, placed at its points' centroid."""
    return (
        df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            tile_x(F.col("longitude"), zoom).cast("long").alias("tile_x"),
            tile_y(F.col("latitude"), zoom).cast("long").alias("tile_y"),
            VALUE,
            F.col("latitude").cast("double").alias("lat"),
            F.col("longitude").cast("double").alias("lon"),
        )
        .groupBy("tile_x", "tile_y")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            mean_of(VALUE).alias("kpi_average"),
            F.avg("lat").alias("centroid_lat"),
            F.avg("lon").alias("centroid_lon"),
        )
    )


def site_points(df: DataFrame) -> DataFrame:
    """Distinct labelled site positions; a site with two positions gives two."""
    return (
        df.select("locationId", "latitude", "longitude")
        .where(F.col("locationId").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )


def map_bounds(points: DataFrame) -> DataFrame:
    """The box enclosing all points (all NULL without points)."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return points.agg(
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def control_options(
    df: DataFrame, chain: Sequence[str], selections: Mapping[str, Sequence[str] | None] | None = None
) -> DataFrame:
    """Options of chained controls in one scan: each document offers the
    value of a control when it matches the selections of every control
    before it in the chain. One row per (control, value) with the number of
    such documents."""
    selections = selections or {}
    guard: Column = F.lit(True)
    offers = []
    for control in chain:
        offers.append(
            F.when(guard, F.struct(F.lit(control).alias("control"), F.col(control).cast("string").alias("value")))
        )
        chosen = selections.get(control)
        if chosen:
            guard = guard & F.col(control).isin(list(chosen))
    return (
        df.select(F.explode(F.array(*offers)).alias("o"))
        .where(F.col("o").isNotNull() & F.col("o.value").isNotNull())
        .groupBy(F.col("o.control").alias("control"), F.col("o.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def _band(anomalies: Column) -> Column:
    return F.when(anomalies < 5, 1).when(anomalies < 10, 2).otherwise(3).cast("int")


def anomaly_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Minimum, average and maximum kpiValue, samples and anomalies, with the
    anomaly band (1 below 5, 2 below 10, else 3)."""
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(
        F.min(VALUE).alias("min_kpi"),
        mean_of(VALUE).alias("kpi_average"),
        F.max(VALUE).alias("max_kpi"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
    )
    return out.withColumn("band", _band(F.col("anomalies")))


def anomalies_only(df: DataFrame) -> DataFrame:
    """Flagged documents."""
    return df.where(F.col("anomaly"))


def hour_column(df: DataFrame, ts: str = TS) -> DataFrame:
    """Adds the hourly bucket name used to partition the serving store."""
    return df.withColumn("hour", hour_key(F.col(ts)))


def paged(docs: DataFrame, page_size: int = 100) -> DataFrame:
    """All documents with their ``position`` in a table sorted by time, newest
    first and ties by ``docId``, and the ``page`` they stand on.

    Documents are ranked within their quarter hour and moved on by the sizes of
    all later ones, so no task sorts the whole table."""
    slot = F.floor(F.unix_micros(TS) / F.lit(900_000_000))
    docs = docs.withColumn("_slot", slot)
    later = Window.orderBy(F.col("_slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy("_slot").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_slot", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_slot").orderBy(F.col(TS).desc(), "docId"))
    placed = docs.withColumn("_place", within).join(offsets, "_slot")
    position = F.col("_place") + F.col("_before")
    return placed.select(
        position.alias("position"),
        F.ceil(position / F.lit(page_size)).alias("page"),
        *[c for c in docs.columns if c != "_slot"],
    )
