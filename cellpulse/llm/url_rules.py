"""Allow and block rules for web addresses, looked up in a sorted array of
64-bit digests that every worker maps into memory."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty for
    NULL and for text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


class DigestArray:
    """Rules in one file: sorted digests, text offsets, verdicts, then texts."""

    def __init__(self, path: str):
        n, self.longest = (int(x) for x in np.fromfile(path, "<i8", 2))
        self.keys = np.memmap(path, "<u8", "r", 16, (n,)) if n else np.empty(0, "<u8")
        self.ends = np.memmap(path, "<i8", "r", 16 + 8 * n, (n + 1,))
        self.allows = np.memmap(path, "u1", "r", 24 + 16 * n, (n,)) if n else np.empty(0, "u1")
        self.texts = np.memmap(path, "u1", "r", 24 + 17 * n) if n else np.empty(0, "u1")

    @staticmethod
    def write(rules: dict[str, str], path: str) -> None:
        texts = [r.encode() for r in rules]
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], "<u8")
        order = np.argsort(keys, kind="stable")
        texts = [texts[i] for i in order]
        allows = np.array([v == "allow" for v in rules.values()], "u1")[order]
        with open(path, "wb") as f:
            f.write(np.array([len(texts), max(map(len, texts), default=0)], "<i8").tobytes())
            f.write(keys[order].tobytes())
            f.write(np.cumsum([0, *map(len, texts)]).astype("<i8").tobytes())
            f.write(allows.tobytes() + b"".join(texts))

    def text(self, i: int) -> bytes:
        return self.texts[self.ends[i] : self.ends[i + 1]].tobytes()

    def find(self, probes: list[bytes]) -> np.ndarray:
        """Each probe's place in the array, or -1: a binary search for all
        digests at once, then the stored text decides."""
        keys = np.array([xxhash.xxh64_intdigest(p) for p in probes], "<u8")
        first, end = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        found = np.full(len(probes), -1)
        for k in np.flatnonzero(end > first):
            found[k] = next((i for i in range(first[k], end[k]) if self.text(i) == probes[k]), -1)
        return found

    def path_lengths(self) -> list[int]:
        texts = (self.text(i).decode() for i in range(len(self.keys)))
        return sorted({len(t) - t.index("/") for t in texts})


def _rule_probes(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """What a fitting rule may read, the longest first in host and in path."""
    while host:
        for n in reversed(lengths):
            if n <= len(path):
                yield host + path[:n]
        host = host.partition(".")[2]


def judge_urls(
    pages: DataFrame, rules: dict[str, str], key: str, url: str = "url", default: str = "allow"
) -> DataFrame:
    """The verdict on every address: ``key``, ``host``, ``path``, ``rule`` and
    ``verdict``.

    ``rules`` maps a host and the start of a path (``example.org/en/``) to
    ``allow`` or ``block``. A rule holds for its host and all subdomains if the
    address's path starts with the rule's; the longest rule wins. Addresses
    without a rule, NULL ones among them, have a NULL rule and the ``default``
    verdict. Repeated rows are judged alike; an empty table gives an empty
    result. The rules are the caller's own list, so the file that the driver
    writes and Spark hands to the executors is as small as that list.
    """
    for rule, verdict in rules.items():
        if "/" not in rule or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
    name = _share(pages.sparkSession, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(SparkFiles.get(name))
        lengths = array.path_lengths()
        for batch in batches:
            probes: list[str] = []
            ends = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                probes += _rule_probes(host, path, lengths)
                ends.append(len(probes))
            distinct = {p: i for i, p in enumerate(dict.fromkeys(probes))}
            found = array.find([p.encode() for p in distinct])
            chosen, verdicts, start = [], [], 0
            for end in ends:
                hits = [p for p in probes[start:end] if found[distinct[p]] >= 0]
                rule = max(hits, key=len, default=None)
                chosen.append(rule)
                allowed = rule is not None and array.allows[found[distinct[rule]]]
                verdicts.append(default if rule is None else "allow" if allowed else "block")
                start = end
            columns = [batch[key], batch["host"], batch["path"]]
            columns += [pa.array(chosen, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url))
    parsed = pages.select(key, host.alias("host"), path.alias("path"))
    kind = parsed.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, host string, path string, rule string, verdict string"
    return parsed.mapInArrow(judge, schema)


def _share(spark: SparkSession, rules: dict[str, str]) -> str:
    """Hand the digest array to all executors; returns its file name."""
    handle, path = tempfile.mkstemp(prefix="url-rules-", suffix=".bin")
    os.close(handle)
    path = os.path.realpath(path)
    DigestArray.write(rules, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
