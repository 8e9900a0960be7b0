"""Shards along a Hilbert curve through several metadata columns.

Rows that agree in most of the columns lie close together on the curve, so a
file cut from it has narrow minima and maxima in every column at once, and a
filter on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from .tables import quoted, stored


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For every orientation of the curve and corner of a cube: the corner's
    place on the curve, and the orientation inside it.

    An orientation is the corner where the curve enters and the axis along
    which it leaves (C. Hamilton, "Compact Hilbert Indices", 2006).
    """
    corners = 1 << dims
    turn = lambda b, k: ((b << k % dims) | (b >> (dims - k % dims))) & (corners - 1)
    gray = lambda i: i ^ (i >> 1)
    ones = lambda i: ((i + 1) & ~i).bit_length() - 1
    place = {gray(i): i for i in range(corners)}
    places, inner = [], []
    for state in range(corners * dims):
        entry, axis = divmod(state, dims)
        for corner in range(corners):
            w = place[turn(corner ^ entry, dims - (axis + 1) % dims)]
            first = gray(2 * ((w - 1) // 2)) if w else 0
            along = ones(w - 1 if w % 2 == 0 else w) if w else 0
            places.append(w)
            inner.append((entry ^ turn(first, axis + 1)) * dims + (axis + along + 1) % dims)
    return places, inner


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by one coordinate of
    ``bits`` bits for each dimension."""
    dims = len(coordinates)
    places, inner = (F.lit(x) for x in _curve_steps(dims))

    def step(at: Column, shift: Column) -> Column:
        corner = sum(
            (
                F.call_function("shiftright", at["point"][k], shift).bitwiseAND(1) * (1 << k)
                for k in range(dims)
            ),
            F.lit(0),
        )
        key = at["state"] * (1 << dims) + corner
        return F.struct(
            (at["index"] * (1 << dims) + places[key]).alias("index"),
            inner[key].alias("state"),
            at["point"].alias("point"),
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("index"),
        F.lit(0).alias("state"),
        F.array(*[c.cast("int") for c in coordinates]).alias("point"),
    )
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step)["index"]


def _text_cuts(values: DataFrame, slices: int) -> list[str]:
    """Texts that part the rows of the only column ``value`` into ``slices``
    runs, as equal in rows as whole values allow. Values are counted first, so a
    very common one is a single row when they are sorted."""
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = values.where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    run = F.shiftright(F.monotonically_increasing_id(), 33)  # the sorted partition
    counts = stored(
        counts.repartitionByRange(parts, "value").sortWithinPartitions("value").withColumn("run", run),
        "text-counts",
    )
    runs = counts.groupBy("run").agg(F.sum("n").alias("rows"))  # one row for each partition
    runs = runs.select(
        "run",
        (F.sum("rows").over(Window.orderBy("run")) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("run").orderBy("value"))
    last = F.least(F.expr(f"upto * {slices} div total"), F.lit(slices - 1))
    cuts = (
        counts.join(F.broadcast(runs), "run")
        .withColumn("upto", upto)
        .where(last > F.expr(f"(upto - n) * {slices} div total"))
    )
    return [r["value"] for r in cuts.select("value").collect()]


def _slice(value: Column, cuts: list) -> Column:
    """How many of the cuts lie at or below the value; 0 for NULL."""
    if not cuts:
        return F.lit(0)
    below = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut <= value))
    return F.when(value.isNotNull(), below).otherwise(0)


def hilbert_shards(
    rows: DataFrame, dimensions: list[str], key: str, shards: int, bits: int = 5
) -> DataFrame:
    """Deal ``rows`` out to ``shards`` runs of the curve, as equal in rows as
    possible (counts differ by one at most).

    Adds ``curve_index``, ``shard`` (from 0) and ``slot`` (the row's place in
    its shard, from 0 without gaps), replacing columns of these names; others
    may have any name. Each dimension is cut at its quantiles into at most
    2**bits slices; NULL counts as the lowest. Columns that aren't numbers are
    ordered as text, by their whole values. Rows in the same cell follow ``key``;
    equal rows take neighbouring places in any order. An empty table gives an
    empty result.
    """
    spark = rows.sparkSession
    rows = rows.drop("curve_index", "shard", "slot")
    slices = 1 << bits
    values = [F.col(quoted(d)) for d in dimensions]
    numeric = [isinstance(rows.schema[d].dataType, NumericType) for d in dimensions]
    values = [v.cast("double" if number else "string") for v, number in zip(values, numeric)]
    inner = [i / slices for i in range(1, slices)]
    numbers = [F.percentile_approx(v, inner) for v, number in zip(values, numeric) if number]
    found = iter(rows.agg(*numbers).first() if numbers else ())
    cuts = [
        next(found) if number else _text_cuts(rows.select(v.alias("value")), slices)
        for v, number in zip(values, numeric)
    ]
    index = hilbert_index([_slice(v, c or []) for v, c in zip(values, cuts)], bits)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("curve_index"), F.col("row")[key]]
    # the id's upper bits number the sorted partition, its lower 33 bits the row
    ordered = stored(
        rows.select(F.struct("*").alias("row"), index.alias("curve_index"))
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "curve-order",
    )
    part = F.shiftright("place", 33)
    # one row for each partition
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    sizes = sizes.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(sizes), "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
        .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", "curve_index", "shard", "slot")
    )


def write_shards(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write dealt rows as Parquet, one folder for each shard, in curve order
    and in files of at most ``rows_per_file`` rows."""
    run = F.floor(F.col("slot") / rows_per_file)
    (
        rows.repartition("shard", run)
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )
