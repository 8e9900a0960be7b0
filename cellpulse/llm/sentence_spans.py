"""Remove passages that stand elsewhere already, found by hashing every run of
consecutive sentences."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: What ends a sentence, with the white space after it.
END = re.compile(rb"[.!?]+\s+|(?:\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)\s*|\n\s*")


def sentences(text: bytes) -> list[bytes]:
    """The text cut after every sentence and line; joined, they give it again."""
    cuts = [0, *(m.end() for m in END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _word_ends(parts: list[bytes]) -> list[int]:
    """How many words stand before each sentence, and in all."""
    return [0, *accumulate(len(p.split()) for p in parts)]


def _run_end(ends: list[int], place: int, run: int, min_words: int) -> int:
    """The sentence after the run at ``place`` of ``run_hashes``. A run of
    ``run`` sentences goes on until it has enough words."""
    at, size = place // run, place % run + 1
    return at + size if size < run else max(at + run, bisect_left(ends, ends[at] + min_words))


def run_hashes(text: bytes, run: int, min_words: int) -> list[int | None]:
    """Hashes of the runs of 1 to ``run`` sentences, ``run`` places for each
    sentence: the shortest run that begins with it first. Case and spacing
    don't count.

    None where fewer sentences are left, or too few words. Also where shorter
    runs with enough words hold all of the run's sentences: wherever the run
    is repeated, so are they.
    """
    plain = [b" ".join(s.lower().split()) for s in sentences(text)]
    ends, count = _word_ends(plain), len(plain)
    found: list[int | None] = [None] * (count * run)
    held = [False] * (count + 1)
    for size in range(1, min(run, count) + 1):
        least = min_words * (1 if size == count else run - size + 1)
        held = [a and b for a, b in zip(held, held[1:])]
        for i, done in enumerate(held):
            if done:
                continue
            place = i * run + size - 1
            end = _run_end(ends, place, run, min_words)
            if end <= count and ends[end] - ends[i] >= least:
                found[place] = xxhash.xxh3_64_intdigest(b"\n".join(plain[i:end])) - (1 << 63)
                held[i] = True
    return found


def _runs(docs: DataFrame, key: str, text: str, run: int, min_words: int) -> DataFrame:
    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                run_hashes(v.as_buffer().to_pybytes(), run, min_words) if v.is_valid else []
                for v in batch[text]
            ]
            columns = [batch[key], batch["_text"], pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "_text", "runs"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, F.xxhash64(text).alias("_text")).mapInArrow(
        hash_all, f"`{key}` {kind}, _text bigint, runs array<bigint>"
    )


def drop_repeated_sentences(
    docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = 3, min_words: int = 8
) -> DataFrame:
    """Remove every sentence that lies in a repeated run, but for the first.

    A run is ``run`` consecutive sentences, and as many more as it takes to
    reach ``min_words`` words; or fewer sentences with ``min_words`` more for
    each one less: 8 words in three sentences, 16 in two or 24 in one. A whole
    text of fewer sentences is a run from ``min_words`` on. The first of equal runs, by ``key`` and place in the
    text, stays. Returns ``key``, ``n_sentences``, ``n_removed`` and ``text``
    with what is left.

    NULL texts stay NULL. Equal rows count as one document and come back alike;
    a NULL key sorts first.
    """
    runs = stored(_runs(docs, key, text, run, min_words), "sentence-runs")
    places = runs.select(key, "_text", F.posexplode("runs").alias("_at", "_run")).where(
        F.col("_run").isNotNull()
    )
    place = F.struct(key, "_text", "_at")
    first = places.groupBy("_run").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    # read from files, so that the join can split the rows of a very common run
    first = stored(first.where("_first <> _last").select("_run", "_first"), "repeated-runs")
    later = places.join(first, "_run").where(~place.eqNullSafe(F.col("_first")))
    marks = later.groupBy(F.col(key).alias("_key"), F.col("_text").alias("_hash")).agg(
        F.collect_set("_at").alias("_starts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, starts in zip(batch[text], batch["_starts"].to_pylist()):
                parts = sentences(value.as_buffer().to_pybytes()) if value.is_valid else []
                ends = _word_ends(parts) if starts else []
                gone = {i for at in starts or () for i in range(at // run, _run_end(ends, at, run, min_words))}
                left = b"".join(p for i, p in enumerate(parts) if i not in gone).decode()
                found.append((len(parts), len(gone), left if value.is_valid else None))
            columns = zip(*found) if found else ([], [], [])
            arrays = [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch[key], *arrays], [key, "n_sentences", "n_removed", "text"])

    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(key, text)
        .join(marks, same, "left")
        .select(key, text, "_starts")
        .mapInArrow(cut, f"`{key}` {kind}, n_sentences bigint, n_removed bigint, text string")
    )
