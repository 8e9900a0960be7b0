"""Find passages of benchmark items in training documents with a suffix
automaton built over all items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z become lower case; every ASCII character but letters and digits separates words.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of all items.

    A state stands for a set of word sequences that end at the same places of
    the items; ``length`` is its longest one, ``link`` the state of its longest
    suffix that occurs elsewhere too.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        paths = []
        for item, words in items:
            if words:
                state, path = 0, []
                for w in words:
                    state = self._extend(state, self.vocabulary.setdefault(w, len(self.vocabulary)))
                    path.append(state)
                paths.append((item, path))
                self.shortest = min(self.shortest, len(words))
        self._note_items(paths)

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that holds exactly ``state``'s longest sequence and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _note_items(self, paths: list[tuple[str, list[int]]]) -> None:
        """For each state, the windows that end where it does: their length
        and items. A short item is one window."""
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for item, path in paths:
            size = min(self.window, len(path))
            for state in path[size - 1 :]:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                self.windows[state].setdefault(size, set()).add(item)
        # a longer sequence also ends with the windows of its suffixes
        self.ending: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((size, frozenset(x)) for size, x in self.windows[state].items())
            self.ending[state] = own + self.ending[self.link[state]]
        del self.windows

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window that the items hold, and those items."""
        hit = np.zeros(len(words) + 1, "i4")
        items: set[str] = set()
        known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), "i4", len(words))
        # a window lies within a run of the items' words
        edges = np.flatnonzero(np.diff(known >= 0, prepend=False, append=False))
        runs = edges.reshape(-1, 2)
        for start, end in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            state = matched = 0
            for at, word in enumerate(known[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                for size, those in self.ending[state]:
                    if size <= matched:
                        hit[at - size] += 1
                        hit[at] -= 1
                        items |= those
        return np.cumsum(hit[:-1]) > 0, items


def without(text: bytes, hit: np.ndarray) -> bytes:
    """The text without its runs of hit words and what separates them."""
    places = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    kept, at = [], 0
    for first, end in edges.tolist():
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
    max_item_bytes: int = 64 << 20,
) -> DataFrame:
    """Judge every document by the benchmark passages that it holds.

    A passage is ``window`` consecutive words of an item, or a shorter item as
    a whole; upper case and ASCII punctuation don't count. Returns ``key``,
    ``n_words``, ``n_hit`` (words inside passages), ``items`` (keys of the items
    found, as sorted text), ``contaminated`` (``n_hit`` is at least
    ``min_share`` of the words, and not 0) and ``clean_text``: the text without
    its passages if it is contaminated, else NULL.

    NULL and empty texts have no words and are clean; NULL items are ignored,
    an item without a key counts under the empty one, and repeated rows are
    judged alike. The items go to every executor, so more than
    ``max_item_bytes`` of their text is refused; judge a larger suite in parts.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"{size} bytes of items; the bound is {max_item_bytes}")
    rows = items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")), item_text).collect()
    automaton = ItemAutomaton(((r[0], words_of((r[1] or "").encode())) for r in rows), window)
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            found = []
            for value in batch[text]:
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                words = words_of(raw)
                hit, those = automaton.match(words)
                n = int(hit.sum())
                bad = n > 0 and n / len(words) >= min_share
                clean = without(raw, hit).decode() if bad else None
                found.append((len(words), n, sorted(those), bad, clean))
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.string())
            columns = zip(*found) if found else ([] for _ in types)
            yield pa.RecordBatch.from_arrays(
                [batch[key], *(pa.array(list(c), t) for c, t in zip(columns, types))],
                [key, "n_words", "n_hit", "items", "contaminated", "clean_text"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        judge,
        f"`{key}` {kind}, n_words bigint, n_hit bigint, items array<string>, "
        "contaminated boolean, clean_text string",
    )
