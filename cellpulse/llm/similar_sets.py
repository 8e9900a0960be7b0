"""Near duplicates by shared word shingles: a similarity join along chosen
paths.

A tree deals documents out to nodes by a minwise token of their shingle sets,
and nodes that are still large again by further tokens chosen for the node, so
that similar documents often stay together and others seldom (Christiani and
Pagh, "Set Similarity Search Beyond MinHash", 2017). Documents that share a
small node are compared with each other on their full sets. Independent trees
find what single ones miss.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellpulse.operators.sizing import bounded_broadcast

from .components import components
from .tables import by_size, stored

#: Minwise tokens of a document. Two sets with a similarity of 0.85 share fewer
#: than half of them once in about 10**8 cases; such pairs aren't compared.
TOKENS = 48
#: A pair with a similarity of 0.85 meets in a tree with that chance if its nodes
#: are small, and misses all trees once in about 10**8 cases.
TREES = 10
#: Trees that join most copies before the others look for what is missing.
FIRST_TREES = 2
NODE_ROWS = 400
DEPTH = 3
#: Percentage of large nodes that branch along two tokens. A pair with a
#: similarity of 0.85 then stays together in about one node after each step.
SECOND_PATHS = 25
HUBS = 4
MAX_LARGE_NODES = 100_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def _mix(x: np.ndarray) -> np.ndarray:
    """The output function of SplitMix64: spreads every bit over all."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd random numbers."""
    return _mix(np.arange(1, count + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_LETTERS = _numbers(256, 1)[_LOWER]
_STEP = _numbers(1, 2)[0]
_FLIPS, _FACTORS = _numbers(TOKENS, 3), _numbers(TOKENS, 4)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of ``shingle``
    words, or of all its words if there are fewer. A-Z count as a-z, and ASCII
    white space parts words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letters = np.flatnonzero(~_SPACE[data])
    if not len(letters):
        return [np.empty(0, "u8")] * len(texts)
    owner = np.searchsorted(offsets, letters, side="right") - 1
    begins = (np.diff(letters, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)
    starts = np.flatnonzero(begins)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    powers = np.cumprod(np.full(place.max() + 1, _STEP))
    words = _mix(np.add.reduceat(_LETTERS[data[letters]] * powers[place], starts))
    counts = np.bincount(owner[starts], minlength=len(texts))
    ends = np.cumsum(counts)
    runs = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    at = np.arange(runs.sum()) + np.repeat(ends - counts - np.cumsum(runs) + runs, runs)
    stop = np.repeat(ends, runs)
    hashes = np.zeros(len(at), "u8")
    for k, factor in enumerate(_numbers(shingle, 5)):
        inside = at + k < stop
        hashes[inside] += words[at[inside] + k] * factor
    return [np.unique(h) for h in np.split(_mix(hashes), np.cumsum(runs)[:-1])]


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each set and each of ``TOKENS`` random orders, 32 bits of the first
    member; 0 for empty sets."""
    out = np.zeros((len(sets), TOKENS), "i4")
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        flat = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        for k in range(TOKENS):
            first = np.minimum.reduceat((flat ^ _FLIPS[k]) * _FACTORS[k], starts)
            out[filled, k] = first.astype("u4").view("i4")
    return out


def _sets(docs: DataFrame, key: str, text: str, shingle: int, whole: bool) -> DataFrame:
    """``key``, a digest ``id`` of its shingle set, its ``size`` and ``tokens``,
    and the ``whole`` set if asked for."""
    names = ["id", "size", "tokens"] + ["hashes"] * whole

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 2 << 20):
            sets = shingle_sets(batch["text"], shingle)
            columns = [
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([t.tobytes() for t in minwise_tokens(sets)], pa.binary()),
            ]
            if whole:
                columns.append(pa.array([s.tobytes() for s in sets], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    columns = ", ".join(f"{n} {'bigint' if n == 'size' else 'binary'}" for n in names)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(read, f"key {kind}, {columns}")


def _token(tokens: str, at: Column | int) -> Column:
    return F.substring(tokens, at * 4 + 1 if isinstance(at, int) else (at * 4 + 1).cast("int"), F.lit(4))


def _hubs(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """For each large node the members most like the others, with their ``rank``.
    Rooms name their own candidates, so that no task sees a whole node."""

    def central(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for room in _by_node(batches):
            tokens = np.frombuffer(b"".join(room["tokens"].to_pylist()), "i4").reshape(-1, TOKENS)
            score = np.zeros(len(tokens), "i8")
            for column in tokens.T:
                _, which, times = np.unique(column, return_inverse=True, return_counts=True)
                score += times[which]
            best = np.argsort(-score, kind="stable")[:HUBS]
            found = room.select(["large", "id", "component"]).take(pa.array(best))
            share = pa.array(score[best] / len(tokens))
            yield pa.RecordBatch.from_arrays([*found.columns, share], ["large", "hub", "main", "score"])

    rooms = dealt.select(F.xxhash64("node", "room").alias("node"), F.col("node").alias("large"), "id", "component")
    rooms = rooms.join(sets.select("id", "tokens"), "id").repartition("node").sortWithinPartitions("node", "id")
    found = rooms.mapInArrow(central, "large bigint, hub binary, main binary, score double")
    rank = F.row_number().over(Window.partitionBy("large").orderBy(F.desc("score"), "hub"))
    return stored(found.withColumn("rank", rank).where(F.col("rank") <= HUBS), "node-hubs")


def _rooms(rows: DataFrame, sets: DataFrame, known: bool) -> DataFrame:
    """Nodes that stay large, dealt out to rooms of about ``NODE_ROWS``.

    The hubs are in every room. Once groups are ``known``, so are all members
    outside the first hub's group: what is only in different rooms then has a
    link already.
    """
    nodes = rows.groupBy("node").agg(F.ceil(F.count("*") / NODE_ROWS).cast("int").alias("rooms"))
    room = F.pmod(F.xxhash64("id", "node"), F.col("rooms")).cast("int")
    dealt = rows.drop("rows").join(bounded_broadcast(nodes, MAX_LARGE_NODES), "node").withColumn("room", room)
    hubs = _hubs(dealt, sets)
    first = hubs.where("rank = 1").select(F.col("large").alias("node"), "main")
    hubs = hubs.select(F.col("large").alias("node"), F.col("hub").alias("id"), F.lit(True).alias("is_hub"))
    dealt = dealt.join(bounded_broadcast(first, MAX_LARGE_NODES), "node").join(
        bounded_broadcast(hubs, MAX_LARGE_NODES), ["node", "id"], "left"
    )
    everywhere = F.coalesce("is_hub", F.lit(False))
    if known:
        everywhere = everywhere | (F.col("component") != F.col("main"))
    rooms = F.when(everywhere, F.sequence(F.lit(0), F.col("rooms") - 1)).otherwise(F.array("room"))
    dealt = dealt.select("node", "id", "component", F.explode(rooms).alias("room"))
    return dealt.select(F.xxhash64("node", "room").alias("node"), "id", "component")


def _nodes(sets: DataFrame, trees: range, known: bool) -> DataFrame:
    """Members of the trees' nodes, at most about ``NODE_ROWS`` in each, without
    nodes that hold a single group."""
    roots = [F.xxhash64(F.lit(t), _token("tokens", t)) for t in trees]
    rows = sets.select("id", "component", F.explode(F.array(*roots)).alias("node"))
    small = []
    depth = DEPTH if known else 1
    for step in range(depth):
        sizes = rows.groupBy("node").agg(
            F.count("*").alias("rows"), F.min("component").alias("one"), F.max("component").alias("other")
        )
        sizes = sizes.where("one <> other").select("node", "rows")
        rows = stored(rows.join(sizes, "node"), "path-nodes")
        small.append(rows.where(F.col("rows") <= NODE_ROWS).drop("rows"))
        rows = rows.where(F.col("rows") > NODE_ROWS)
        if rows.isEmpty():
            break
        if step == depth - 1:
            small.append(_rooms(rows, sets, known))
            break
        rows = rows.drop("component").join(sets, "id")
        chosen = [F.pmod(F.xxhash64("node", F.lit(b)), F.lit(TOKENS)) for b in (0, 1)]
        paths = [F.xxhash64("node", c, _token("tokens", c)) for c in chosen]
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(100)) < SECOND_PATHS
        paths = F.when(second, F.array(*paths)).otherwise(F.array(paths[0]))
        rows = rows.select("id", "component", F.explode(paths).alias("node"))
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def _by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, node by node."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        node = batch["node"].to_numpy()
        starts = np.flatnonzero(np.diff(node, prepend=node[:1])).tolist()
        if held and held[-1]["node"][0].as_py() != node[0]:
            yield pa.concat_batches(held)
            held = []
        for start, end in zip([0, *starts], [*starts, len(node)]):
            if start:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _alike(node: pa.RecordBatch, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each member the earlier ones that may be similar by size and tokens,
    most similar first."""
    tokens = np.frombuffer(b"".join(node["tokens"].to_pylist()), "i4").reshape(-1, TOKENS)
    sizes = node["size"].to_numpy()
    for i in range(1, len(sizes)):
        shared = (tokens[:i] == tokens[i]).sum(axis=1)
        near = np.minimum(sizes[:i], sizes[i]) * 100 >= np.maximum(sizes[:i], sizes[i]) * percent
        found = np.flatnonzero(near & (2 * shared >= TOKENS))
        yield i, found[np.argsort(-shared[found], kind="stable")]


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members each of the other sets has in common with ``one``."""
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    return np.add.reduceat(one[at] == flat, np.cumsum([0] + [len(o) for o in others[:-1]]), dtype="i8")


def _links(docs: DataFrame, sets: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar sets that share a node, enough to
    connect each group there."""

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _by_node(batches):
            groups = np.array(node["component"].to_pylist(), object)
            use = np.zeros(node.num_rows, bool)
            for i, others in _alike(node, percent):
                others = others[groups[others] != groups[i]]
                use[others] = True
                use[i] |= len(others) > 0
            if use.any():
                yield node.select(["node", "id", "component"]).filter(pa.array(use))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _by_node(batches):
            ids = node["id"].to_pylist()
            _, groups = np.unique(np.array(node["component"].to_pylist(), object), return_inverse=True)
            sets = [np.frombuffer(h, "u8") for h in node["hashes"].to_pylist()]
            links = []
            for i, others in _alike(node, percent):
                step = 1
                while len(others := others[groups[others] != groups[i]]):
                    some, others = others[:step], others[step:]
                    both = _shared(sets[i], [sets[j] for j in some])
                    either = np.array([len(sets[j]) for j in some]) + len(sets[i]) - both
                    for j in some[100 * both >= percent * either]:
                        if groups[i] != groups[j]:
                            links.append((ids[i], ids[j]))
                            groups[groups == groups[i]] = groups[j]
                    step = 32
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links)], ["a", "b"])

    described = nodes.join(sets.drop("component", "first"), "id")
    described = described.repartition("node").sortWithinPartitions("node", "id")
    likely = stored(described.mapInArrow(promising, "node bigint, id binary, component binary"), "likely-similar")
    # full sets only of documents that need them; equal sets are read once
    wanted = sets.join(likely.select("id").distinct(), "id", "left_semi").select("first", F.col("id").alias("wanted"))
    texts = docs.join(wanted, F.col("key").eqNullSafe(F.col("first")), "left_semi")
    whole = _sets(texts, "key", "text", shingle, whole=True).drop("key")
    rows = likely.join(whole, "id").repartition("node").sortWithinPartitions("node", "id")
    return stored(rows.mapInArrow(compare, "a binary, b binary"), "similar-links")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 85
) -> DataFrame:
    """``key``, ``n_shingles`` (the size of the text's set of distinct runs of
    ``shingle`` words), ``component_id`` (the smallest key that can be reached
    over similar documents) and ``kept`` (whether that is the key itself).

    Two documents are similar if their sets share ``percent`` or more of their
    union. Texts without words (NULL, empty or blank) have an empty set and are
    linked with nothing. Repeated rows are returned each time; a NULL key names
    a group only if nothing else does. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = stored(_sets(docs, "key", "text", shingle, whole=False), "shingle-sets")
    sets = found.where("size > 0").groupBy("id").agg(
        F.min("key").alias("first"), F.first("size").alias("size"), F.first("tokens").alias("tokens")
    )
    sets = stored(sets.withColumn("component", F.col("id")), "distinct-sets")
    links = None
    for trees in (range(FIRST_TREES), range(FIRST_TREES, TREES)):
        nodes = _nodes(sets, trees, known=links is not None)
        new = _links(docs, sets, nodes, shingle, percent)
        links = new if links is None else links.unionAll(new)
        groups = stored(components(links, "a", "b"), "similar-groups")
        sets = sets.drop("component").join(groups, F.col("id") == F.col("node"), "left")
        sets = stored(
            sets.withColumn("component", F.coalesce("component", "id")).drop("node"), "grouped-sets"
        )
    names = sets.groupBy("component").agg(F.min("first").alias("name"))
    named = stored(sets.join(names, "component").select("id", "name"), "named-sets")
    own = F.coalesce("name", "key")
    return found.join(named, "id", "left").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        own.alias("component_id"),
        F.coalesce(F.col("key") == own, F.lit(True)).alias("kept"),
    )
