"""Encode texts with a SentencePiece byte-pair model, and decode them.

The pieces' places in a batch of words come from a suffix array; a shortest
walk over them then picks the ones that byte-pair merging would leave.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import by_size, numbered_columns

#: SentencePiece writes spaces as this character.
SPACE = "▁"
WORD = re.compile(rb" *[^ ]+| +$")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: New words are searched together up to this size; it takes about 150 times as
#: much memory. A single longer word is searched by itself.
SEARCH_BYTES = 1 << 18
#: Bounds of what an encoder remembers: words with their pieces, and pairs.
KNOWN_BYTES = 32 << 20
KNOWN_PAIRS = 100_000


def _keys(text: np.ndarray, width: int) -> list[np.ndarray]:
    """For every position the following bytes, eight to a number, in the order
    of text comparison."""
    padded = np.concatenate([text, np.zeros(8 * width, "u1")]).astype("u8")
    eight = np.zeros(len(text) + 8 * (width - 1), "u8")
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i : i + len(eight)]
    return [eight[8 * i : 8 * i + len(text)] for i in range(width)]


def _words(text: bytes) -> list[bytes]:
    """The words that no piece crosses: each with the spaces before it, of
    which a single one isn't written."""
    if b"  " not in text and text[:1] != b" " and text[-1:] != b" ":
        return text.split(b" ")
    words = WORD.findall(b" " + text)
    return [w[1:] if w[1:2] not in (b" ", b"") else w for w in words]


class PieceTable:
    """The pieces of a model, and an encoder for whole words."""

    def __init__(self, pieces: list[tuple[str, float, bool]]):
        """pieces: text, score, and whether it may come out of merging."""
        self.bytes = [
            bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p)) else p.replace(SPACE, " ").encode()
            for p, _, _ in pieces
        ]
        self.sizes = [len(b) for b in self.bytes]
        self.byte_id = {int(m[1], 16): i for i, (p, _, _) in enumerate(pieces) if (m := BYTE.fullmatch(p))}
        own = {p.replace(SPACE, " "): i for i, (p, _, merged) in enumerate(pieces) if merged}
        self.score = {p: pieces[i][1] for p, i in own.items()}
        self.ids = own
        self.width = -(-max((len(p.encode()) for p in own), default=1) // 8)
        ordered = sorted(own, key=lambda p: p.encode())
        self.order = np.array([own[p] for p in ordered])
        self.names = {i: p for p, i in own.items()}
        raw = [p.encode() for p in ordered]
        self.lengths = np.array([len(r) for r in raw], "i8")
        pad = 8 * self.width
        low = b"".join(r.ljust(pad, b"\0") for r in raw)
        high = b"".join(r.ljust(pad, b"\xff") for r in raw)
        self.low, self.high = (np.frombuffer(x, ">u8").astype("u8").reshape(-1, self.width) for x in (low, high))
        self.long_heads = np.unique(self.low[self.lengths > 8, 0])
        self.stable: dict[int, bool] = {}
        self.pairs = np.full(1 << 21, -1)  # pairs seen lately, each with its answer as last bit
        self.unknown: dict[str, int] = {}
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    @staticmethod
    def load(path: str) -> PieceTable:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        return PieceTable(
            [(model.id_to_piece(i), model.get_score(i), not special(i)) for i in range(len(model))]
        )

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging itself: the best pair first, the left one of equals."""
        none, score = float("-inf"), self.score.get
        parts = list(text)
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two pieces alone."""
        key = left << 32 | right
        if (known := self.stable.get(key)) is None:
            if len(self.stable) > KNOWN_PAIRS:
                self.stable.clear()
            pair = [self.names[left], self.names[right]]
            known = self.stable[key] = self.merge("".join(pair)) == pair
        return known

    def _edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of every piece in the
        text, by end and with longer pieces first."""
        keys = _keys(np.frombuffer(text, "u1"), self.width)
        suffixes = np.argsort(keys[0])
        # the order among equal first bytes matters only below longer pieces
        tied = np.flatnonzero(np.isin(keys[0][suffixes], self.long_heads))
        subset = suffixes[tied]
        suffixes[tied] = subset[np.lexsort([k[subset] for k in keys[::-1]])]
        ranked = [k[suffixes] for k in keys]

        def search(wanted: np.ndarray, after: bool) -> np.ndarray:
            low, high = np.zeros(len(wanted), "i8"), np.full(len(wanted), len(text))
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, len(text) - 1)
                below, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for i, column in enumerate(ranked):
                    here = column[middle]
                    below |= equal & (here < wanted[:, i])
                    equal &= here == wanted[:, i]
                below |= equal & after
                low = np.where(open_ & below, middle + 1, low)
                high = np.where(open_ & ~below, middle, high)
            return low

        first, end = search(self.low, False), search(self.high, True)
        times = end - first
        which = np.repeat(np.arange(len(times)), times)
        within = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        starts = suffixes[first[which] + within]
        ends = starts + self.lengths[which]
        order = np.argsort(ends * 64 + 63 - np.minimum(self.lengths[which], 63))
        return starts[order], ends[order], self.order[which][order]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together. A byte that no text holds keeps pieces
        from reaching into the next one."""
        words = [w if w[:1] == b" " else b" " + w for w in words]
        text = b"\xff".join(words) + b"\xff"
        starts, ends, pieces = self._edges(text)
        bounds = np.cumsum([0, *(len(w) + 1 for w in words)])
        last = np.full(len(text) + 1, -1)
        # characters that are no piece stand for themselves until they are written as bytes
        for i, char in self._strangers(text, starts, ends):
            last[i + len(char.encode())] = self._name(char)
        begin = bounds[np.searchsorted(bounds, starts, "right") - 1]
        first = (starts == begin) & (last[ends] < 0)
        last[ends[first]] = np.where(first, pieces, 0)[first]
        # the walk: all words at once up to 64 bytes, then the few longer ones by themselves
        depth = ends - begin
        near = np.flatnonzero((depth <= 64) & (starts > begin))
        near = near[np.argsort(depth[near].astype("u1"), kind="stable")]
        steps = np.searchsorted(depth[near], np.arange(1, 66))
        for low, high in zip(steps, steps[1:]):
            edges = near[low:high]
            self._relax(last, starts[edges], ends[edges], pieces[edges])
        last = last.tolist()
        far = depth > 64
        for start, end, piece in zip(starts[far].tolist(), ends[far].tolist(), pieces[far].tolist()):
            if last[end] < 0 and self._stays(last[start], piece):
                last[end] = piece
        sizes, plain = self.sizes, len(self.bytes)
        for word, begin in zip(words, bounds.tolist()):
            at, out = begin + len(word), []
            while at > begin:
                piece = last[at]
                if piece < plain:
                    out.append(piece)
                    at -= sizes[piece]
                else:
                    char = self.names[piece].encode()
                    out += [self.byte_id[b] for b in reversed(char)]
                    at -= len(char)
            self.known[word if word[:2] == b"  " or word == b" " else word[1:]] = pack(f"<{len(out)}i", *reversed(out))

    def _relax(self, last: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> None:
        """Let pieces that end equally far into their words follow the last
        piece before them, where merging would leave them side by side."""
        free = last[ends] < 0
        starts, ends, pieces = starts[free], ends[free], pieces[free]
        pairs = last[starts] << 32 | pieces
        slots = (pairs * 0x1E3779B97F4A7C15 >> 40) & (len(self.pairs) - 1)
        lost = np.flatnonzero(self.pairs[slots] >> 1 != pairs)
        for i in lost[np.unique(pairs[lost], return_index=True)[1]].tolist():
            pair = int(pairs[i])
            self.pairs[slots[i]] = pair << 1 | self._stays(pair >> 32, pair & 0xFFFFFFFF)
        found = self.pairs[slots]
        stays = (found & 1).astype(bool)
        for i in np.flatnonzero(found >> 1 != pairs).tolist():  # another pair took the slot
            stays[i] = self._stays(int(pairs[i]) >> 32, int(pairs[i]) & 0xFFFFFFFF)
        last[ends[stays]] = pieces[stays]

    def _name(self, char: str) -> int:
        if char not in self.unknown:
            self.unknown[char] = len(self.bytes) + len(self.unknown)
            self.names[self.unknown[char]] = char
        return self.unknown[char]

    def _strangers(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, str]]:
        raw = np.frombuffer(text, "u1")
        heads = np.flatnonzero((raw & 0xC0) != 0x80)
        sizes = np.diff(heads, append=len(raw))
        single = np.zeros(len(raw) + 1, bool)
        size_at = np.zeros(len(raw) + 1, "i8")
        size_at[heads] = sizes
        single[starts[ends - starts == size_at[starts]]] = True
        strange = ~single[heads] & (raw[heads] != 255)
        for i, size in zip(heads[strange].tolist(), sizes[strange].tolist()):
            yield i, text[i : i + size].decode()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The piece numbers of each text, as little-endian 32-bit integers."""
        split = [_words(text.replace(SPACE.encode(), b" ")) if text else [] for text in texts]
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        new, size = [], 0
        for word in {w for words in split for w in words if w not in self.known}:
            if new and size + len(word) > SEARCH_BYTES:
                self._learn(new)
                new, size = [], 0
            new.append(word)
            size += len(word) + 1
            self.held += 5 * len(word) + 150  # with up to four bytes a letter, and the objects
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def decoded(pieces: list[bytes], ids: list[int]) -> str:
    """The text that piece numbers stand for."""
    text = b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_pieces(
    docs: DataFrame,
    model: str,
    key: str = "doc_id",
    text: str = "text",
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """``key``, the columns of ``carry``, and ``piece_ids``, the numbers that
    the SentencePiece model at path ``model`` (byte-pair, without
    normalisation) gives each text.

    NULL texts have NULL, empty ones an empty list; repeated rows are encoded
    each time. The driver reads the model and sends its pieces to the workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model))
    names = [key, *(carry or {})]
    whole = f"c{len(names)}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, whole, 1 << 20):
            texts = [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in batch[whole]]
            ids = shared.value.encode(texts)
            ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(
                ends,
                pa.array(np.frombuffer(b"".join(ids), "<i4")),
                mask=batch[whole].is_null() if batch[whole].null_count else None,
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], lists], [*batch.schema.names[:-1], "piece_ids"]
            )

    others = [c.alias(n) for n, c in (carry or {}).items()]
    rows = numbered_columns(docs.select(key, *others, text))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    coded = rows.mapInArrow(encode, ", ".join([*fields, "piece_ids array<int>"]))
    return coded.toDF(*names, "piece_ids")


def decode_pieces(encoded: DataFrame, model: str, ids: str = "piece_ids") -> DataFrame:
    """The same rows with ``text``, what their piece numbers stand for, as a
    further column (in place of one of this name). NULL stays NULL."""
    encoded = encoded.drop("text") if ids != "text" else encoded
    shared = encoded.sparkSession.sparkContext.broadcast(PieceTable.load(model).bytes)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                decoded(shared.value, v.values.to_numpy(zero_copy_only=False).tolist()) if v.is_valid else None
                for v in batch[ids]
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, "text string"]))
