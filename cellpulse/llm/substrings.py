"""Remove every stretch of text that stands earlier in the corpus already.

Places of the texts are sorted by what follows them, and neighbours in that
order compared, as with a suffix array. A difference cover keeps the sort
small: from a seventh of all places it tells where repeats can lie at all, and
only the others there are merged in. As strings are compared over a fixed
length, the names of the sampled places are final at once, without recursion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import fresh_path

from .tables import by_size, stored

#: Any distance modulo PERIOD is the difference of two of these numbers.
PERIOD, COVER = 57, [0, 1, 3, 13, 32, 36, 43, 52]

#: 64-bit noise for each byte, and an odd multiplier that mixes names.
NOISE = np.random.default_rng(7).integers(0, 1 << 64, 256, "u8", endpoint=False)
MIX = np.uint64(0x9E3779B97F4A7C15)

#: Target size of the names that are sorted together.
GROUP_BYTES = 8 << 20


class Chunk:
    """Neighbouring documents, end to end."""

    def __init__(self, text: bytes, ends: list[int], length: int):
        self.text, self.length = np.frombuffer(text, "u1"), length
        self.ends = np.array(ends, "i8")
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype("i8")
        sizes = self.ends - self.starts
        self.room = np.repeat(self.ends, sizes) - np.arange(len(self.text))  # to the document's end
        self.within = np.repeat(sizes, sizes) - self.room

    def _names(self, places: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit name for the ``size`` bytes at each of the sorted places:
        names of runs are joined to those of twice the length, the last two of
        which overlap."""
        out = np.empty(len(places), "u8")
        block = 1 << 15  # what the processor's cache holds
        cuts = np.searchsorted(places, np.arange(0, len(self.text) + block, block))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            here = places[cuts[i] : cuts[i + 1]] - i * block
            names, width = NOISE[self.text[i * block : (i + 1) * block + size]], 1
            while 2 * width <= size:
                longer = names[:-width] * MIX + names[width:]
                names, width = longer ^ longer >> np.uint64(29), 2 * width
            joined = (names[here] * MIX + names[here + size - width]) * MIX
            out[cuts[i] : cuts[i + 1]] = (joined ^ joined >> np.uint64(32)) * MIX
        return out

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the difference cover, and names for the bytes that two
        equal strings share after such a place."""
        size = self.length - PERIOD + 1
        chosen = np.isin(np.arange(PERIOD), COVER)
        places = np.flatnonzero(chosen[self.within % PERIOD] & (self.room >= size))
        return places, self._names(places, size)

    def around(self, repeated: np.ndarray) -> np.ndarray:
        """Runs, as starts and ends in turn, of places whose string holds a
        repeated sampled place."""
        change = np.zeros(len(self.text) + 1, "i4")
        first = np.maximum(repeated - PERIOD + 1, repeated - self.within[repeated])
        np.add.at(change, first, 1)
        change[repeated + 1] -= 1
        inside = (np.cumsum(change[:-1]) > 0) & (self.room >= self.length)
        return np.flatnonzero(np.diff(inside, prepend=False, append=False))

    def candidates(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the runs, with names for their strings."""
        starts, sizes = runs[::2], runs[1::2] - runs[::2]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return places, self._names(places, self.length)

    def covered(self, places: np.ndarray) -> np.ndarray:
        """Which bytes lie in the strings at the given places."""
        change = np.zeros(len(self.text) + 1, "i4")
        change[places] += 1
        np.add.at(change, places + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def pack_sorted(names: np.ndarray) -> tuple[int, bytes]:
    """Ascending numbers as their distances, each in as few bytes as the
    largest needs; that size comes first."""
    steps = np.diff(names, prepend=names.dtype.type(0)).astype("<u8")
    size = max(1, -(-int(steps.max()).bit_length() // 8))
    return size, steps.view("u1").reshape(-1, 8)[:, :size].tobytes()


def unpack_sorted(size: int, packed: np.ndarray) -> np.ndarray:
    steps = np.zeros((len(packed) // size, 8), "u1")
    steps[:, :size] = packed.reshape(-1, size)
    return np.cumsum(steps.view("<u8")[:, 0], dtype="u8")


class Names:
    """Distinct names of one chunk, of ``width`` bits, dealt to groups by the
    first ``bits`` of these. The other bits are sent."""

    def __init__(self, names: np.ndarray, bits: int, width: int):
        short = names >> np.uint64(64 - width)
        self.distinct, self.first, self.place, self.times = np.unique(
            short, return_index=True, return_inverse=True, return_counts=True
        )
        self.starts = np.arange(1 << bits, dtype="u8") << np.uint64(width - bits)
        self.groups = np.append(np.searchsorted(self.distinct, self.starts), len(self.distinct))

    def rows(self) -> Iterator[tuple[int, int, bytes]]:
        for group in np.flatnonzero(np.diff(self.groups)).tolist():
            names = self.distinct[self.groups[group] : self.groups[group + 1]]
            yield group, *pack_sorted(names - self.starts[group])

    def marked(self, replies: list[dict]) -> np.ndarray:
        """For each of the chunk's names whether its group's reply marks it."""
        marks = np.zeros(len(self.distinct), bool)
        for reply in replies:
            low, high = self.groups[reply["group"]], self.groups[reply["group"] + 1]
            bits = np.frombuffer(reply["marks"], "u1")
            marks[low:high] = np.unpackbits(bits, count=high - low).astype(bool)
        return marks[self.place]


def _compare(earlier: bool):
    """Sort the names of one group over all chunks and mark those with an equal
    neighbour; with ``earlier``, only those whose equal stands before them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        packed = [np.frombuffer(p.as_buffer(), "u1") for p in table["names"]]
        parts = [unpack_sorted(*p) for p in zip(table["size"].to_pylist(), packed)]
        names = np.concatenate(parts)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        marks = np.zeros(len(names), bool)
        marks[order[1:][same]] = True
        if not earlier:
            marks[order[:-1][same]] = True
        ends = np.cumsum([len(p) for p in parts])
        replies = [np.packbits(m).tobytes() for m in np.split(marks, ends[:-1])]
        keep = np.array([any(r) for r in replies], bool)
        return pa.table(
            {
                "chunk": table["chunk"].filter(keep),
                "group": table["group"].filter(keep),
                "marks": pa.array([r for r, k in zip(replies, keep) if k], pa.binary()),
            }
        )

    return compare


def _chunks(docs: DataFrame, key: str, text: str, chunk_bytes: int) -> DataFrame:
    """The documents in the order of ``key``, in rows of many, stored in as many
    buckets as a shuffle has partitions: joining replies moves no text."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(by_size(batches, text, chunk_bytes), number):
            raw = [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in batch[text]]
            keys = pa.ListArray.from_arrays([0, batch.num_rows], batch[key])
            ends = pa.array([np.cumsum([len(r) for r in raw])], pa.list_(pa.int64()))
            blob = pa.array([b"".join(raw)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), keys, ends, blob], ["chunk", "keys", "ends", "data"]
            )

    kind = docs.schema[key].dataType.simpleString()
    packed = (
        docs.select(key, text)
        .repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .mapInArrow(pack, f"chunk bigint, keys array<{kind}>, ends array<bigint>, data binary")
    )
    name = f"text_chunks_{uuid4().hex[:12]}"
    packed.write.bucketBy(parts, "chunk").option("compression", "zstd").option(
        "path", fresh_path(spark, "text-chunks")
    ).saveAsTable(name)
    return spark.table(name)


def _replies(rows: DataFrame, compare, name: str) -> DataFrame:
    found = rows.groupBy("group").applyInArrow(compare, "chunk bigint, group int, marks binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("group", "marks")).alias(name))


def drop_repeated_substrings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 100,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also
    starts earlier: in a document of smaller ``key``, or before in the same.

    Texts are taken as UTF-8 and judged as given, not by what is left of them;
    strings never reach from one document into the next. Returns ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    bytes that are left, of which the first or last character may be cut.
    NULL counts as empty. Rows of one key are compared like different
    documents, in any order. ``length`` must be 75 at least.
    """
    if length < PERIOD + 18:
        raise ValueError("strings this short need another difference cover")
    chunks = _chunks(docs, key, text, chunk_bytes)
    total = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    # Sampled names only point to candidates, so a chance match in a thousand
    # does no harm; those that decide get all the bits there are.
    bits = max(4, math.ceil(math.log2(total / GROUP_BYTES + 1)))
    short = min(64, bits + 8 * max(4, math.ceil((math.log2(total + 1) + 7 - bits) / 8)))

    def sampled(row: dict) -> tuple[Chunk, np.ndarray, Names]:
        chunk = Chunk(row["data"], row["ends"], length)
        places, names = chunk.sample()
        return chunk, places, Names(names, bits, short)

    def candidates(row: dict) -> tuple[Chunk, np.ndarray, Names]:
        chunk = Chunk(row["data"], row["ends"], length)
        places, names = chunk.candidates(np.array(row["runs"], "i8"))
        return chunk, places, Names(names, bits, min(64, bits + 56))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single(batches):
            chunk, places, names = sampled(row)
            repeated = names.marked(row["sampled"] or []) | (names.times[names.place] > 1)
            runs = pa.array([chunk.around(places[repeated])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]], pa.int64()), runs], ["chunk", "runs"])

    def send(find):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _single(batches):
                dealt = list(find(row)[2].rows())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["chunk"]] * len(dealt), pa.int64()),
                        pa.array([g for g, _, _ in dealt], pa.int32()),
                        pa.array([s for _, s, _ in dealt], pa.int32()),
                        pa.array([n for _, _, n in dealt], pa.binary()),
                    ],
                    ["chunk", "group", "size", "names"],
                )

        return rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single(batches):
            chunk, places, names = candidates(row)
            again = names.marked(row["compared"] or [])
            again |= names.first[names.place] != np.arange(len(places))
            gone = chunk.covered(places[again])
            out = []
            for start, end in zip(chunk.starts.tolist(), chunk.ends.tolist()):
                lost = gone[start:end]
                spans = int(np.count_nonzero(np.diff(lost, prepend=False) & lost))
                out.append((end - start, int(lost.sum()), spans, chunk.text[start:end][~lost].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(list(c), t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(
                [row["keys"], *arrays], [key, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    sent = "chunk bigint, group int, size int, names binary"
    first = _replies(chunks.mapInArrow(send(sampled), sent), _compare(False), "sampled")
    runs = stored(chunks.join(first, "chunk", "left").mapInArrow(narrow, "chunk bigint, runs array<bigint>"), "repeat-runs")
    marked = chunks.join(runs, "chunk")
    second = _replies(marked.mapInArrow(send(candidates), sent), _compare(True), "compared")
    second = stored(second, "repeat-replies")
    kind = docs.schema[key].dataType.simpleString()
    return marked.join(second, "chunk", "left").mapInArrow(
        cut, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one; the keys stay an Arrow array."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch[n][i].as_py() for n in batch.schema.names if n != "keys"}
            yield row | {"keys": batch["keys"][i].values}
