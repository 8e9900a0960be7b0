"""Quality rules: fixed limits, then outliers against a robust picture of the
documents of the same language and source."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: What the outlier test looks at, and the smallest spread of each that counts.
#: Ordinary texts have no symbols or repeated lines at all, so that without it
#: the first one would lie infinitely far out.
VECTOR: dict[str, tuple[str, float]] = {
    "length": ("log1p(n_words)", 0.5),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.3),
    "symbols": ("log1p(n_symbols / greatest(n_words, 1))", 0.03),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.12),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.15),
}

#: Up to so many cells, of less than a kilobyte each, are broadcast.
MAX_CELLS = 20_000


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated
    runs of three, and lines with a word."""
    words = text.split()
    bare = b"".join(words)
    follow = len(bare) - len(bare.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(bare) - len(bare.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        numbers = dict(zip(dict.fromkeys(words), count()))
        ids = np.fromiter(map(numbers.__getitem__, words), "i8", len(words))
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) >= 1 << 20:  # three numbers no longer fit in 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, run, times = np.unique(
            pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True
        )
        twice = times[run] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : len(twice) + shift] |= twice
        repeated = int(covered.sum())
    return (
        len(words),
        len(bare) - follow,
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def _statistics(docs: DataFrame, key: str, text: str, groups: list[str]) -> DataFrame:
    names = [key, *groups]

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(
                [
                    text_statistics(v.as_buffer().to_pybytes() if v.is_valid else b"")
                    for v in batch[text]
                ],
                "i8",
            ).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *map(pa.array, found.T)], [*names, *COUNTS]
            )

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names]
    schema = ", ".join([*kinds, *(f"{c} bigint" for c in COUNTS)])
    return docs.select(*dict.fromkeys([*names, text])).mapInArrow(count_all, schema)


def _chi_square(share: float, degrees: int) -> float:
    """The value that a share of a chi-square distribution stays below
    (Wilson and Hilferty's approximation)."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(share) * a**0.5) ** 3


def _chi_square_share(value: float, degrees: int) -> float:
    a = 2 / (9 * degrees)
    return NormalDist().cdf(((value / degrees) ** (1 / 3) - 1 + a) / a**0.5)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its cell's centre."""
    n = len(VECTOR)
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(VECTOR)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    return sum(
        (F.col("inverse")[i * n + j] * off[i] * off[j] * (1 if i == j else 2) for i, j in pairs),
        F.lit(0.0),
    )


def _pictures(moments: DataFrame, widen: float) -> DataFrame:
    """Centre, inverse covariance and its determinant from each cell's sums."""
    n = len(VECTOR)
    noise = np.diag([spread**2 for _, spread in VECTOR.values()])

    def solve(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in tables:
            out = []
            for r in t.itertuples():
                centre = np.array(r.sums) / r.rows
                square = np.array(r.squares).reshape(n, n) / r.rows - np.outer(centre, centre)
                covariance = widen * square + noise
                inverse = np.linalg.inv(covariance).ravel().tolist()
                out.append((r.cell, centre.tolist(), inverse, np.linalg.det(covariance)))
            yield pd.DataFrame(out, columns=["cell", "centre", "inverse", "determinant"])

    return moments.mapInPandas(
        solve, "cell string, centre array<double>, inverse array<double>, determinant double"
    )


def _concentrate(
    vectors: DataFrame, core: float, steps: int, small: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Minimum covariance determinant of each cell, by concentration: take the
    ``core`` share of rows nearest to the last centre, and measure them again,
    until no determinant falls by a hundredth. ``small`` marks tables of one
    row for each cell."""
    n, names = len(VECTOR), list(VECTOR)
    start = vectors.groupBy("cell").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in names]
    )
    spreads = [
        F.pow((F.col(x)[2] - F.col(x)[0]) / 1.349, 2) + spread**2
        for x, (_, spread) in VECTOR.items()
    ]
    zero = F.lit(0.0)
    pictures = start.select(
        "cell",
        F.array(*[F.col(x)[1] for x in names]).alias("centre"),
        F.array(*[1 / spreads[i] if i == j else zero for i in range(n) for j in range(n)]).alias(
            "inverse"
        ),
        F.lit(float("inf")).alias("determinant"),
    )
    value = _chi_square(core, n)
    widen = core / _chi_square_share(value, n + 2)
    for _ in range(steps):
        far = vectors.join(small(pictures), "cell").withColumn("distance", _distance())
        limit = far.groupBy("cell").agg(F.percentile_approx("distance", core).alias("limit"))
        moments = (
            far.join(small(limit), "cell")
            .where(F.col("distance") <= F.col("limit"))
            .groupBy("cell")
            .agg(
                F.count("*").alias("rows"),
                F.array(*[F.sum(x) for x in names]).alias("sums"),
                F.array(*[F.sum(F.col(x) * F.col(y)) for x in names for y in names]).alias(
                    "squares"
                ),
            )
        )
        closer = stored(_pictures(moments, widen), "quality-pictures")
        last = pictures.select("cell", F.col("determinant").alias("before"))
        falls = F.col("determinant") < 0.99 * F.col("before")
        pictures, going = closer, closer.join(last, "cell").where(falls).limit(1).count()
        if not going:
            break
    return pictures


def judge_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_cell: int = 200,
    core: float = 0.75,
    outliers: float = 1e-6,
    steps: int = 6,
) -> DataFrame:
    """Keep or reject every document.

    A document fails the fixed rules (``base_failed``) with fewer than
    ``min_words`` words, or with more than ``max_repeated`` of them in runs of
    three words that occur again. The others are compared with the documents
    of their language and source: the statistics of ``VECTOR`` give the squared
    Mahalanobis ``distance`` from the cell's centre under its minimum
    covariance determinant, and ordinary documents lie beyond the limit with a
    chance of ``outliers``. Cells of fewer than ``min_cell`` documents form one
    for their language; if that is too small as well, they join the language's
    largest cell, or one for all languages without a large cell.

    Returns ``key``, the counts, ``base_failed``, ``distance`` (NULL if the
    fixed rules decide, or too few documents are there to compare) and ``kept``.
    NULL and empty texts have no words and fail. NULL languages and sources are
    a group of their own. Repeated rows are judged alike.
    """
    groups = list(dict.fromkeys([lang, source]))
    repeated = F.col("n_repeat_words") > max_repeated * F.col("n_words")
    measured = _statistics(docs, key, text, groups).select(
        F.col(key).alias("_key"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("_lang"),
        F.concat_ws("\x1f", F.coalesce(lang, F.lit("")), F.coalesce(source, F.lit(""))).alias("_cell"),
        *COUNTS,
        ((F.col("n_words") < min_words) | repeated).alias("base_failed"),
        *[F.expr(x).alias(name) for name, (x, _) in VECTOR.items()],
    )
    measured = stored(measured, "quality-statistics")
    passed = measured.where(~F.col("base_failed"))
    cells = passed.groupBy("_lang", "_cell").agg(F.count("*").alias("_n"))
    large = F.col("_n") >= min_cell
    languages = cells.groupBy("_lang").agg(
        F.sum(F.when(~large, F.col("_n"))).alias("_rest"),
        F.max_by("_cell", F.when(large, F.col("_n"))).alias("_largest"),
    )
    cells = cells.join(languages, "_lang").select(
        "_cell",
        F.when(large, F.concat(F.lit("cell "), "_cell"))
        .when(F.col("_rest") >= min_cell, F.concat(F.lit("language "), "_lang"))
        .otherwise(F.coalesce(F.concat(F.lit("cell "), "_largest"), F.lit("all")))
        .alias("cell"),
        "_n",
    )
    cells = stored(cells, "quality-cells")
    known = cells.groupBy("cell").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= 4 * len(VECTOR))
    # Rows stay where they are while the tables of cells are small: a source may
    # hold a third of all documents.
    few = cells.limit(MAX_CELLS + 1).count() <= MAX_CELLS
    small = F.broadcast if few else lambda table: table
    named = small(cells.select("_cell", "cell"))
    vectors = passed.join(named, "_cell").join(small(known.select("cell")), "cell")
    pictures = _concentrate(vectors.select("cell", *VECTOR), core, steps, small)
    limit = _chi_square(1 - outliers, len(VECTOR))
    judged = (
        measured.join(named, "_cell", "left")
        .join(small(pictures), "cell", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    )
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= limit)
    return judged.select(
        F.col("_key").alias(key), *COUNTS, "base_failed", "distance", kept.alias("kept")
    )
