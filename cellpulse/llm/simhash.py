"""SimHash fingerprints, and groups of documents whose fingerprints differ in
few bits, found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import by_size, stored
from .url_rules import LOWER, UPPER

#: For each byte, its bits in eight byte-wide counters of one 64-bit number.
SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], "<u8")


def shingle_hashes(text: Column, shingle: int) -> Column:
    """XXH64 (seed 42) of every run of ``shingle`` words, or of all words if
    there are fewer; A-Z count as a-z, and ASCII white space parts words."""
    spaced = F.translate(text, UPPER + "\t\n\x0b\f\r", LOWER + " " * 5)
    words = F.array_remove(F.split(spaced, " "), "")
    last = F.greatest(F.size(words) - shingle, F.lit(0))

    def run(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0))),
            lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + k) for k in range(shingle)])),
        )

    # a one-element array binds the words, so that they are split once
    hashes = F.transform(F.array(words), run)[0]
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def fingerprints_of(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of hashes: the bits set in over half."""
    lanes = hashes.astype("<u8", copy=False).view("u1").reshape(-1, 8)
    starts = np.concatenate([[0], ends[:-1]])
    # byte-wide counters overflow at 256, so runs are counted in pieces of 255
    pieces = np.maximum(-(-(ends - starts) // 255), 1)
    owner = np.repeat(np.arange(len(ends)), pieces)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = starts[owner] + 255 * step
    counts = np.zeros((len(ends), 64), "i4")
    filled = ends > starts
    if filled.any():
        use = filled[owner]
        first = np.flatnonzero(np.diff(owner[use], prepend=-1))
        for lane in range(8):
            sums = np.add.reduceat(SPREAD[lanes[:, lane]], cuts[use])
            eight = sums.view("u1").reshape(-1, 8)
            counts[filled, 8 * lane : 8 * lane + 8] = np.add.reduceat(eight, first, dtype="i4")
    bits = 2 * counts > (ends - starts)[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` of every text; 0 without words."""

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["hashes"]
            ends = np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False)).astype("i8")
            hashes = runs.flatten().to_numpy(zero_copy_only=False)
            found = fingerprints_of(hashes, ends).view("<i8")
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(found)], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    hashes = shingle_hashes(F.coalesce(F.col(text), F.lit("")), shingle)
    return docs.select(key, hashes.alias("hashes")).mapInArrow(
        count_bits, f"`{key}` {kind}, fingerprint bigint"
    )


class BKTree:
    """Fingerprints in a tree whose children are keyed by their distance in
    bits from the parent."""

    def __init__(self, root: int):
        self.value, self.children = root, {}

    def add(self, value: int) -> None:
        node = self
        while (distance := (node.value ^ value).bit_count()) in node.children:
            node = node.children[distance]
        if distance:
            node.children[distance] = BKTree(value)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """All members within ``radius`` bits. By the triangle inequality they
        lie below edges whose key differs from the distance by no more."""
        nodes = [self]
        while nodes:
            node = nodes.pop()
            distance = (node.value ^ value).bit_count()
            if distance <= radius:
                yield node.value
            for edge in range(distance - radius, distance + radius + 1):
                if edge in node.children:
                    nodes.append(node.children[edge])


def _links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits, one fewer than the
    members of a group at most. Each value looks for its neighbours among the
    earlier ones and then joins the tree."""
    group: dict[int, int] = {}

    def root(value: int) -> int:
        while (up := group.get(value, value)) != value:
            group[value] = value = group.get(up, up)
        return value

    tree = BKTree(values[0])
    for value in values[1:]:
        for other in tree.near(value, radius):
            if (top := root(other)) != (own := root(value)):
                group[own] = top
                yield value, other
        tree.add(value)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints that differ in ``radius`` bits at
    most: not all pairs, but enough to connect every group.

    The 64 bits are cut into ``radius + 2`` blocks. Two near fingerprints agree
    in two blocks at least, so one BK-tree for each pair of blocks and their
    bits finds every link, and no tree has to be sent anywhere.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(
        *[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b"]
        left = np.empty((0, 2), "i8")
        for last, batch in _with_end(batches):
            new = np.empty((0, 2), "i8")
            if batch is not None:
                new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)
            rows = np.concatenate([left, new])
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1))
            ends = np.append(starts[1:], len(rows))
            if not last and len(starts):  # the last tree may go on in the next batch
                left = rows[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            links: list[tuple[int, int]] = []
            for i in np.flatnonzero(ends - starts > 1):
                links += _links(rows[starts[i] : ends[i], 1].tolist(), radius)
                if len(links) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names)
                    links = []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names)

    rows = prints.select(F.explode(keys).alias("tree"), "fingerprint")
    return rows.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key of the
    documents that can be reached over links of ``radius`` bits at most.

    Texts without words (NULL, empty or blank) have the fingerprint 0 and are
    linked like any other. Repeated rows are returned each time; a NULL key
    never names a group that has another one.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    first = stored(first, "distinct-fingerprints")
    linked = components(near_links(first.select("fingerprint"), radius), "a", "b")
    linked = stored(linked, "fingerprint-groups")
    groups = first.join(linked, F.col("fingerprint") == F.col("node"))
    names = groups.groupBy("component").agg(F.min("_first").alias("_name"))
    named = linked.join(names, "component").select("node", "_name")
    ids = first.join(named, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("_name", "_first").alias("component_id")
    )
    return prints.join(ids, "fingerprint").select(key, "fingerprint", "component_id")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None
