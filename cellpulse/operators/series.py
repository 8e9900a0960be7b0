"""KPI time series: profiling and preparation for detectors.

A series is one (neId, kpiName) with all its rows, repeated ones included.
Positions, gap filling and what builds on them sort each week of a series by
itself and carry a small summary from week to week, so a long series spreads
over many tasks. Exact quartiles need the order of all values of a series.

Row order inside a series is startTime, then kpiValue ascending with NULL
last; ``position`` counts from 1 in that order.

Quantiles are exact and sort-based (linear interpolation between the values
at ranks floor and ceil of p * (count - 1)), so a long series spills instead
of being held in memory by an aggregate buffer. ``describe_series_approx``
offers the bounded-memory sketch for fleets where exact quartiles are not
worth the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.text import series_label
from cellpulse.operators.ranks import quantiles
from cellpulse.operators.sizing import bounded_broadcast
from cellpulse.schemas import SERIES_KEY

KEY = SERIES_KEY
V = "kpiValue"
TRAIN, VALIDATION, TEST = "train", "validation", "test"
QUARTILES = (0.25, 0.5, 0.75)


def _by_key(key: Sequence[str] = KEY):
    return Window.partitionBy(*key)


def select_series(
    df: DataFrame, elements: Sequence[str] | None = None, kpis: Sequence[str] | None = None
) -> DataFrame:
    """Keep the chosen elements and KPIs (exact text; empty means all)."""
    if elements:
        df = df.where(F.col("neId").isin(list(elements)))
    if kpis:
        df = df.where(F.col("kpiName").isin(list(kpis)))
    return df


# Time span that one task sorts of a series (one week of readings).
CHUNK_MS = 7 * 24 * 3600 * 1000
# Summaries of series and their chunks are broadcast up to this many rows.
MAX_SUMMARY_ROWS = 200_000


def with_positions(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Adds ``position`` (1-based, in series order) and ``n`` (series rows)."""
    return _chunked(history, key).drop("_prev", "_next")


def _point() -> Column:
    return F.when(F.col(V).isNotNull(), F.struct(F.col("startTime").alias("t"), F.col(V).alias("v")))


def _chunked(history: DataFrame, key: Sequence[str], chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Positions and nearest values before/after of every row, computed per
    (series, time chunk) as a segmented scan.

    A chunk never splits one startTime, so series order across chunks is
    chunk order. One small table with a row per (series, chunk) carries the
    row offset and the last value before and first value after each chunk;
    joined back, it completes the per-chunk running windows. Adds
    ``position``, ``n``, ``_prev`` and ``_next``."""
    key = list(key)
    df = history.withColumn("_chunk", F.floor(F.col("startTime") / F.lit(chunk_ms)))
    summary = df.groupBy(*key, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_point()).alias("_first"), F.max(_point()).alias("_last")
    )
    w = Window.partitionBy(*key).orderBy("_chunk")
    summary = (
        summary.withColumn(
            "_offset", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*key)))
        .withColumn("_carry_prev", F.last("_last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_carry_next", F.first("_first", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))
        .select(*key, "_chunk", "_offset", "n", "_carry_prev", "_carry_next")
    )
    rows = df.join(bounded_broadcast(summary, MAX_SUMMARY_ROWS), [*key, "_chunk"])
    local = Window.partitionBy(*key, "_chunk")
    ordered = local.orderBy(F.col("startTime").asc(), F.col(V).asc_nulls_last())
    reverse = local.orderBy(F.col("startTime").desc(), F.col(V).desc_nulls_first())
    running = Window.unboundedPreceding, Window.currentRow
    rows = rows.withColumn("position", (F.row_number().over(ordered) + F.col("_offset")).cast("int"))
    rows = rows.withColumn(
        "_prev", F.coalesce(F.last(_point(), ignorenulls=True).over(ordered.rowsBetween(*running)), F.col("_carry_prev"))
    )
    rows = rows.withColumn(
        "_next", F.coalesce(F.last(_point(), ignorenulls=True).over(reverse.rowsBetween(*running)), F.col("_carry_next"))
    )
    return rows.drop("_chunk", "_offset", "_carry_prev", "_carry_next")


def series_overview(history: DataFrame) -> DataFrame:
    """Every series with its row count, value count and short label."""
    counts = history.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.count(V).alias("values"))
    return counts.select(*KEY, series_label(F.col("neId"), F.col("kpiName")).alias("label"), "rows", "values")


def describe_series(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per series; a
    series without values has count 0 and NULL elsewhere."""
    names = ["q25", "q50", "q75"]
    figures = history.groupBy(*key).agg(
        F.count(V).alias("count"),
        F.avg(V).alias("mean"),
        F.stddev_samp(V).alias("std"),
        F.min(V).alias("min"),
        F.max(V).alias("max"),
    )
    quartiles = quantiles(history, key, V, dict(zip(names, QUARTILES)), order=["startTime"])
    return figures.join(quartiles, list(key), "left").select(*key, "count", "mean", "std", "min", *names, "max")


def describe_series_approx(history: DataFrame, key: Sequence[str] = KEY, accuracy: int = 10_000) -> DataFrame:
    """As ``describe_series`` but with sketch quartiles (rank error at most
    count / accuracy); exact count, min and max. One partial aggregate per
    map task, no sort."""
    q = F.percentile_approx(V, list(QUARTILES), accuracy)
    out = history.groupBy(*key).agg(
        F.count(V).alias("count"),
        F.avg(V).alias("mean"),
        F.stddev_samp(V).alias("std"),
        F.min(V).alias("min"),
        q.alias("_q"),
        F.max(V).alias("max"),
    )
    return out.select(
        *key,
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def histogram(history: DataFrame, key: Sequence[str] = KEY, bins: int = 30) -> DataFrame:
    """Equal-width histogram between each series' min and max; every bin
    appears (count 0 allowed). Bin i holds e_i <= v < e_(i+1), the last bin
    also holds max; e_i = min + i * (max - min) / bins and e_bins = max.
    When min = max all values fall in the middle bin of edges min - 0.5 +
    i / bins.

    Series bounds are one partial aggregate, broadcast back to the values
    (one row per series); the counts of all bins come from one aggregate of
    ``bins`` conditional counts, so empty bins need no join and no series is
    ever sorted or gathered into one task."""
    key = list(key)
    present = history.where(F.col(V).isNotNull())
    bounds = present.groupBy(*key).agg(F.min(V).alias("_min"), F.max(V).alias("_max"))
    values = present.join(bounded_broadcast(bounds.toDF(*bounds.columns), MAX_SUMMARY_ROWS), key)
    step = (F.col("_max") - F.col("_min")) / F.lit(bins)
    flat = F.col("_max") == F.col("_min")

    def edge(i: Column) -> Column:
        regular = F.when(i == bins, F.col("_max")).otherwise(
            F.col("_min") + i * (F.col("_max") - F.col("_min")) / F.lit(bins)
        )
        return F.when(flat, F.col("_min") - F.lit(0.5) + i / F.lit(bins)).otherwise(regular)

    guess = F.least(F.greatest(F.floor((F.col(V) - F.col("_min")) / step), F.lit(0)), F.lit(bins - 1))
    placed = values.withColumn("_g", F.when(flat, F.lit(bins // 2)).otherwise(guess))
    placed = placed.withColumn(
        "_bin",
        F.when(flat, F.col("_g"))
        .when(F.col(V) < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col(V) >= edge(F.col("_g") + 1)) & (F.col("_g") < bins - 1), F.col("_g") + 1)
        .otherwise(F.col("_g")),
    )
    counts = placed.groupBy(*key).agg(
        F.first("_min").alias("_min"),
        F.first("_max").alias("_max"),
        F.array(*[F.count_if(F.col("_bin") == i) for i in range(bins)]).alias("_counts"),
    )
    exploded = counts.select(*key, "_min", "_max", F.posexplode("_counts").alias("bin", "count"))
    return exploded.select(
        *key,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.col("count").cast("long").alias("count"),
    )


def box_stats(history: DataFrame, key: Sequence[str] = KEY, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whisker`` IQRs of
    the quartiles, and the number of values beyond the whiskers."""
    names = ["q1", "median", "q3"]
    present = history.where(F.col(V).isNotNull())
    quartiles = quantiles(present, key, V, dict(zip(names, QUARTILES)), order=["startTime"])
    quartiles = quartiles.withColumn("iqr", F.col("q3") - F.col("q1")).checkpoint()
    values = present.select(*key, V).join(bounded_broadcast(quartiles, MAX_SUMMARY_ROWS), list(key))
    low = F.col(V) >= F.col("q1") - F.lit(whisker) * F.col("iqr")
    high = F.col(V) <= F.col("q3") + F.lit(whisker) * F.col("iqr")
    return values.groupBy(*key, *names, "iqr").agg(
        F.min(F.when(low, F.col(V))).alias("lower_whisker"),
        F.max(F.when(high, F.col(V))).alias("upper_whisker"),
        F.count_if(~(low & high)).alias("outliers"),
    )


def null_profile(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows, NULL values and 100 x (nulls / rows rounded half-even to four
    decimals), with the rounding done exactly in integers."""
    counts = history.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(V).isNull()).alias("nulls")
    )
    scaled = F.col("nulls") * F.lit(10_000)
    q = F.floor(scaled / F.col("rows"))
    r = scaled - q * F.col("rows")
    twice = r * 2
    rounded = (
        F.when(twice > F.col("rows"), q + 1)
        .when((twice == F.col("rows")) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return counts.select(*key, "rows", "nulls", (rounded / F.lit(100.0)).alias("null_pct"))


def fill_check(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Whether NULLs remain after gap filling: a NULL row stays NULL only when
    no value comes before it in series order, i.e. when it lies strictly
    before the first value's startTime (or the series has no value). One
    aggregate, no sort."""
    agg = history.groupBy(*key).agg(
        F.min(F.when(F.col(V).isNull(), F.col("startTime"))).alias("_first_null"),
        F.max(F.col(V).isNull().cast("int")).alias("_any_null"),
        F.min(F.when(F.col(V).isNotNull(), F.col("startTime"))).alias("_first_value"),
    )
    has = (F.col("_any_null") == 1) & (
        F.col("_first_value").isNull() | (F.col("_first_null") < F.col("_first_value"))
    )
    return agg.select(*key, has.alias("has_nulls"))


def head_fraction(
    history: DataFrame, key: Sequence[str] = KEY, fraction_denominator: int = 20
) -> DataFrame:
    """The first floor(n / 20) rows (five percent) of every series."""
    pos = with_positions(history, key)
    return pos.where(F.col("position") <= F.floor(F.col("n") / F.lit(fraction_denominator))).select(
        *key, "position", "startTime", V
    )


def interpolate(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Fills NULLs linearly in time between the nearest values before and
    after (in series order); after the last value the last value holds,
    before the first value NULL stays. Adds no rows."""
    pos = _chunked(history, key)
    t0, v0 = F.col("_prev.t").cast("double"), F.col("_prev.v")
    t1, v1 = F.col("_next.t").cast("double"), F.col("_next.v")
    t = F.col("startTime").cast("double")
    line = v0 + (v1 - v0) * (t - t0) / (t1 - t0)
    filled = (
        F.when(F.col(V).isNotNull(), F.col(V))
        .when(F.col("_prev").isNull(), F.lit(None))
        .when(F.col("_next").isNull() | (F.col("_next.t") == F.col("_prev.t")), v0)
        .otherwise(line)
    )
    return pos.select(*key, "position", "n", "startTime", filled.alias(V))


def split_name(position: Column, n: Column) -> Column:
    """train / validation / test of a position among n rows: holdout =
    ceil(3n / 10), test = ceil(holdout / 2), computed in integers."""
    holdout = F.floor((n * 3 + 9) / 10)
    test = F.floor((holdout + 1) / 2)
    train = n - holdout
    validation = holdout - test
    return (
        F.when(position <= train, F.lit(TRAIN))
        .when(position <= train + validation, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )


def split(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Time-ordered 70/15/15 split of every series (nothing is shuffled)."""
    pos = with_positions(history, key)
    return pos.select(*key, "position", "startTime", split_name(F.col("position"), F.col("n")).alias("split"))


def prepared(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Filled values with their split: key, position, startTime, split,
    kpiValue (filled)."""
    filled = interpolate(history, key)
    return filled.select(
        *key, "position", "startTime", split_name(F.col("position"), F.col("n")).alias("split"), V
    )


def zscore(history: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Train and validation rows with z = (value - train mean) / train sample
    std; NULL when the value or std is NULL or std is 0.

    The filled rows are checkpointed to the shared folder, as the statistics
    and the result both need them; the statistics are one partial aggregate per
    series, so no series is gathered into one task."""
    key = list(key)
    prep = prepared(history, key).where(F.col("split") != TEST).checkpoint()
    train_value = F.when(F.col("split") == TRAIN, F.col(V))
    stats = prep.groupBy(*key).agg(F.avg(train_value).alias("_mean"), F.stddev_samp(train_value).alias("_std"))
    prep = prep.join(bounded_broadcast(stats.toDF(*stats.columns), MAX_SUMMARY_ROWS), key)
    z = F.when(F.col("_std") != 0, (F.col(V) - F.col("_mean")) / F.col("_std"))
    return prep.select(*key, "position", "startTime", "split", V, z.alias("z"))


def with_borrowed_chunks(df: DataFrame, chunk_rows: int, steps: int, chunk: str, own: str) -> DataFrame:
    """Each row once in its own position chunk (``own`` true) and, when it is
    among the first ``steps - 1`` rows of its chunk, once more in the chunk
    before (``own`` false). One pass: an explode, not a union, so the input
    is computed once."""
    c = F.floor((F.col("position") - 1) / F.lit(chunk_rows))
    offset = (F.col("position") - 1) - c * F.lit(chunk_rows)
    copies = F.array(
        F.struct(c.alias("c"), F.lit(True).alias("o")),
        F.when((offset < steps - 1) & (c > 0), F.struct((c - 1).alias("c"), F.lit(False).alias("o"))),
    )
    exploded = df.withColumn("_copy", F.explode(copies)).where(F.col("_copy").isNotNull())
    return exploded.withColumn(chunk, F.col("_copy.c")).withColumn(own, F.col("_copy.o")).drop("_copy")


def sequences(
    scored: DataFrame, key: Sequence[str] = KEY, steps: int = 96, value: str = "z", chunk_rows: int = 100_000
) -> DataFrame:
    """All runs of ``steps`` consecutive rows within each series and split
    (NULL elements kept); a part of m rows gives m - steps + 1 runs.

    Parts are cut into chunks of ``chunk_rows`` positions; the first
    ``steps - 1`` rows of each chunk are also handed to the chunk before it,
    which needs them to finish its last runs. A long series is therefore
    spread over many tasks."""
    if chunk_rows < steps:
        raise ValueError("chunk_rows must be at least steps")
    key = list(key)
    both = with_borrowed_chunks(scored, chunk_rows, steps, chunk="_chunk", own="_own")
    w = (
        Window.partitionBy(*key, "split", "_chunk")
        .orderBy("position")
        .rowsBetween(Window.currentRow, steps - 1)
    )
    runs = both.select(
        *key,
        "split",
        "_own",
        F.col("position").alias("first_position"),
        F.col("startTime").alias("first_startTime"),
        F.flatten(F.collect_list(F.array(F.col(value))).over(w)).alias(value),
    )
    return runs.where(F.col("_own") & (F.size(value) == steps)).drop("_own")
