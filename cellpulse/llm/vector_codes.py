"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in a small codebook for that part.

The codebooks come from rounds of exact integer k-means. The parts at one
position are sorted along a Hilbert curve and stored in flat blocks with their
smallest and greatest components and their sum. In each round the block's box
tells which entries can be nearest to anything inside: if only one can, the
block counts as a whole, else its rows are compared with those few entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.sizing import bounded_broadcast

from .tables import stored

MAX_LONG = (1 << 63) - 1
#: Rows of a block: small boxes need small blocks, fast arithmetic large ones.
BLOCK_ROWS = 512
MAX_LABELS = 200_000


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) as doubles; exact for a scale that is a power of two."""
    return np.floor(values.astype("f8") * scale)


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays in a type in which squared distances between their rows are
    exact: doubles up to 2**53, Python's own integers beyond."""
    peak = max((float(np.abs(a).max()) for a in arrays if a.size), default=0.0)
    width = max(a.shape[-1] for a in arrays)
    if 4 * width * peak * peak < 2**53:
        return [a.astype("f8") for a in arrays]
    return [np.array([int(x) for x in a.ravel()], object).reshape(a.shape) for a in arrays]


def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The entries that may be nearest to some point of the box, ascending.

    The entry nearest to the box's centre is the measure: another one stays if
    somewhere in the box it is at least as near.
    """
    low, high, book = exact(low, high, book)
    centre = ((low + high - 2 * book) ** 2).sum(axis=1)
    best = int(np.argmin(centre))
    apart = book - book[best]
    norms = (book**2).sum(axis=1)
    lead = 2 * np.maximum(low * apart, high * apart).sum(axis=1) + norms[best] - norms
    return np.flatnonzero(lead >= 0)


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry (the first of equal ones) and its squared
    distance."""
    values, book = exact(values, book)
    scores = (book**2).sum(axis=1) - 2 * (values @ book.T)
    found = np.argmin(scores, axis=1)
    return found, scores[np.arange(len(values)), found] + (values**2).sum(axis=1)


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells with ``bits`` bits in each column
    (J. Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [cells[:, i].astype("i8") for i in range(cells.shape[1])]
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i, axis in enumerate(axes):
            flip = axis >> shift & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(flip, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), "i8")
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> shift & 1 == 1, (1 << shift) - 1, 0)
    places = np.zeros(len(cells), "i8")
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | ((axis ^ turn) >> shift & 1)
    return places


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one length, zeros at the end."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _blocks(kept: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """All parts of all vectors in flat blocks along the curve, stored."""
    size = width // parts
    size_of_cell = kept.select(F.explode("vector").alias("x")).agg(
        F.avg("x"), F.stddev_pop("x"), F.max(F.abs("x"))
    )
    middle, spread, peak = (x or 0.0 for x in size_of_cell.first())
    kind = "<i2" if peak * scale < 2**15 else "<i4" if peak * scale < 2**31 else "<f8"
    # 56 bits hold the place on the curve, 7 bits above them the part
    dims = min(size, 56)
    bits = min(56 // dims, 8) if dims else 1
    cells = 1 << bits

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], width)
            step = 5 * spread / cells
            if not 0 < step < np.inf:
                step = np.inf
            for part in range(parts):
                own = matrix[:, part * size : (part + 1) * size]
                near = np.floor((own[:, :dims].astype("f8") - middle) / step) + cells // 2
                place = curve_places(np.clip(near, 0, cells - 1), bits) if dims else np.zeros(len(own), "i8")
                data = whole_numbers(own, scale).astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place | part << 56),
                        batch["row"],
                        pa.array([r.tobytes() for r in data], pa.binary()),
                    ],
                    ["place", "row", "data"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["place"].to_numpy() >> 56
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            rows = []
            for start, end in zip(starts, np.append(starts[1:], len(part))):
                for at in range(start, end, BLOCK_ROWS):
                    piece = batch.slice(at, min(BLOCK_ROWS, end - at))
                    data = b"".join(piece["data"].to_pylist())
                    values = np.frombuffer(data, kind).reshape(piece.num_rows, size)
                    rows.append(
                        {
                            "part": int(part[at]),
                            "rows": piece["row"].to_numpy().tobytes(),
                            "data": data,
                            "low": values.min(axis=0).tobytes(),
                            "high": values.max(axis=0).tobytes(),
                            # sums of larger numbers are taken anew when needed
                            "total": None if kind == "<f8" else values.sum(axis=0, dtype="i8").tobytes(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(
                rows,
                pa.schema([("part", pa.int32())] + [(n, pa.binary()) for n in ("rows", "data", "low", "high", "total")]),
            )

    # the row number parts equal vectors, of which there may be very many
    placed = kept.select("row", "vector").mapInArrow(places, "place bigint, row bigint, data binary")
    ordered = placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    blocks = ordered.mapInArrow(
        pack, "part int, rows binary, data binary, low binary, high binary, total binary"
    )
    return stored(blocks, "vector-blocks"), kind


def _open(block: dict, kind: str, size: int, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries that matter in a block, and its rows."""
    low, high = (np.frombuffer(block[n], kind) for n in ("low", "high"))
    rows = len(block["data"]) // (np.dtype(kind).itemsize * size) if size else 0
    return shortlist(low, high, book), np.frombuffer(block["data"], kind).reshape(rows, size)


def _round(blocks: DataFrame, kind: str, size: int, books: np.ndarray, limbs: int) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down;
    an entry that is nearest to none stays."""
    parts, entries = books.shape[:2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), "i8")
        totals = np.zeros((parts, entries, size), object)
        for batch in batches:
            for block in batch.to_pylist():
                part = block["part"]
                few, values = _open(block, kind, size, books[part])
                if len(few) == 1 and block["total"] is not None:
                    counts[part, few[0]] += len(values)
                    totals[part, few[0]] += np.frombuffer(block["total"], "i8").astype(object)
                    continue
                found, _ = nearest(values, books[part][few])
                counts[part, few] += np.bincount(found, minlength=len(few))
                (whole,) = exact(values)
                member = (found == np.arange(len(few))[:, None]).astype(whole.dtype)
                sums = member @ whole
                totals[part, few] += np.array([int(x) for x in sums.ravel()], object).reshape(sums.shape)
        used = np.argwhere(counts)
        mask = (1 << 32) - 1
        digits = [
            [int(x) >> 32 * i if i == limbs - 1 else int(x) >> 32 * i & mask for x in totals[p, e] for i in range(limbs)]
            for p, e in used
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(used[:, 0], pa.int32()),
                pa.array(used[:, 1], pa.int32()),
                pa.array(counts[counts > 0], pa.int64()),
                pa.array(digits, pa.list_(pa.int64())),
            ],
            ["part", "entry", "n", "digits"],
        )

    sums = blocks.select("part", "data", "low", "high", "total").mapInArrow(
        assign, "part int, entry int, n bigint, digits array<bigint>"
    )
    width = size * limbs
    sums = sums.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("digits", F.lit(i))) for i in range(width)]).alias("digits")
    )
    books = books.copy()
    for part, entry, n, digits in sums.collect():  # one row for each entry at most
        for i in range(size):
            total = sum(d << 32 * j for j, d in enumerate(digits[i * limbs : (i + 1) * limbs]))
            books[part, entry, i] = total // n
    return books


def vector_codes(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    carry: tuple[str, ...] = (),
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``key``, the ``carry`` columns, ``codes`` (the entry numbers of a
    vector's parts) and ``error`` (the squared distance to those entries) of
    every vector, and the codebooks by part, entry and position.

    Components count as floor(``scale`` * x), so every step is exact and the
    result doesn't depend on the order or partitions of the rows. A codebook
    starts with the parts of the ``entries`` smallest keys (NULL last, equal
    keys by their vectors); it is shorter if there are fewer vectors. Rows drop
    whose vector is NULL or holds NULL, NaN or an infinite number. Vectors are
    filled with zeros to the longest length that ``parts`` divides. Repeated
    rows are returned each time. An error beyond 64 bits is given as the
    greatest number. An empty table gives an empty result.
    """
    if not 0 < parts <= 127 or not 0 < entries <= 256 or scale & (scale - 1):
        raise ValueError("at most 127 parts and 256 entries, and a power of two as scale")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < float("inf"), F.lit(False)))
    kept = stored(
        rows.where(finite).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(vector).alias("vector"),
            F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("of"),
        ),
        "vectors",
    )
    count, longest = kept.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = -(-(longest or 0) // parts) * parts
    size = width // parts
    first = kept.select("of.key", "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries)
    start = [r["vector"] + [0] * (width - len(r["vector"])) for r in first.collect()]
    whole = whole_numbers(np.array(start, "f8").reshape(len(start), parts, size), scale)
    books = np.array([int(x) for x in whole.ravel()], object).reshape(whole.shape).transpose(1, 0, 2)
    named = [F.col("of.key").alias(key), *[F.col(f"of.c{i}").alias(c) for i, c in enumerate(carry)]]
    if not count:
        empty = [F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")]
        return kept.select(*named, *empty), books
    blocks, kind = _blocks(kept, width, parts, scale)
    limbs = 1 if kind != "<f8" else 36  # doubles have up to 1024 bits, and sums a few more
    for _ in range(rounds):
        books = _round(blocks, kind, size, books, limbs)
    most = MAX_LONG // parts

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                few, values = _open(block, kind, size, books[block["part"]])
                ids = np.frombuffer(block["rows"], "i8")
                found, error = nearest(values if size else np.zeros((len(ids), 0)), books[block["part"]][few])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        pa.array(np.full(len(ids), block["part"]), pa.int32()),
                        pa.array(few[found], pa.int32()),
                        pa.array([min(int(e), most) for e in error], pa.int64()),
                    ],
                    ["row", "part", "entry", "error"],
                )

    found = blocks.select("part", "rows", "data", "low", "high").mapInArrow(
        assign, "row bigint, part int, entry int, error bigint"
    )
    codes = found.groupBy("row").agg(
        F.array(*[F.max(F.when(F.col("part") == p, F.col("entry"))) for p in range(parts)]).alias("codes"),
        F.when(F.max("error") == most, F.lit(MAX_LONG)).otherwise(F.sum("error")).alias("error"),
    )
    return kept.select("row", "of").join(codes, "row").select(*named, "codes", "error"), books


def add_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Add ``group_error``, the sum of ``error`` over rows with the same value
    of ``group`` (NULL is a value)."""
    coded = stored(coded, "coded-vectors")
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(MAX_LONG)).cast("bigint")
    sums = coded.groupBy(F.col(group).alias("_group")).agg(total.alias("group_error"))
    sums = bounded_broadcast(sums, MAX_LABELS)
    return coded.join(sums, coded[group].eqNullSafe(sums["_group"])).drop("_group")
