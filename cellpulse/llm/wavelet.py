"""Token numbers of a corpus in wavelet matrices: compressed files that still
answer what stands at a place, how often a token occurs, and where."""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import by_size


class WaveletMatrix:
    """One bit-plane for each bit of the tokens, the highest first. After each
    plane the tokens with a 0 move to the front, in their order."""

    def __init__(self, planes: list[bytes], length: int):
        self.planes, self.length = planes, length
        # ones before every 64th place
        self.ranks = []
        for plane in planes:
            words = np.frombuffer(plane.ljust(-(-len(plane) // 8) * 8 + 8, b"\0"), "u8")
            self.ranks.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype="i8")]))
        self.zeros = [length - int(r[-1]) for r in self.ranks]

    @staticmethod
    def build(tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (tokens & (1 << shift)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            tokens = np.concatenate([tokens.compress(~ones), tokens.compress(ones)])
        return WaveletMatrix(planes, len(tokens))

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        word, rest = divmod(end, 64)
        tail = int.from_bytes(self.planes[level][8 * word : 8 * word + 8], "little")
        return int(self.ranks[level][word]) + (tail & (1 << rest) - 1).bit_count()

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            bit = self.planes[level][at >> 3] >> (at & 7) & 1
            token = token << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before a place, or in all."""
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def select(self, token: int, nth: int) -> int:
        """The place of the token's ``nth`` occurrence, counted from 0."""
        start, end = self._range(token, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(f"{end - start} occurrences of {token}")
        at = start + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.length
            while low < high:  # the first place with more than `wanted` such bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All tokens, rebuilt from the last plane to the first."""
        kind = "u2" if len(self.planes) <= 16 else "u4"
        values = np.zeros(self.length, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            raw = np.frombuffer(self.planes[level], "u1")
            ones = np.unpackbits(raw, count=self.length, bitorder="little").view(bool)
            before = np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[: self.zeros[level]]
            bit = np.array(1 << (len(self.planes) - 1 - level), kind)
            before[np.flatnonzero(ones)] = values[self.zeros[level] :] | bit
            values = before
        return values


#: Stands between words that are encoded as one text, and how many these are.
MARK, JOINED = b" \x01 ", 500

#: The rules of tokenizers that lower-case a text, cut it with this pattern and
#: hand each part to the model alone.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PART_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": PARTS}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Latin-1 without white space and control characters. Composing leaves it as it
#: is, and its letters and numbers can be listed for Python's patterns.
LATIN = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x100))]


class WordTokenizer:
    """Token numbers word by word, for tokenizers that never join text across
    white space and drop it; each distinct word is encoded once. With
    ``PART_RULES``, so is each distinct part of the words in Latin-1."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.code = {"<u2": "H", "<u4": "I"}[self.kind]
        self.known: dict[str, bytes] = {}
        self.mark = self._tokens([MARK])[0]
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.in_parts = None
        if all(rules[name] == rule for name, rule in PART_RULES.items()):
            self._learn_parts({token["content"][0] for token in rules["added_tokens"]})

    def _learn_parts(self, added: set[str]) -> None:
        """Patterns for words that can be cut here: they hold no character that
        starts an added token, which is found before any rule applies."""
        of_kind = lambda kind: "".join(c for c in LATIN if unicodedata.category(c)[0] == kind)
        letters, numbers = of_kind("L"), of_kind("N")
        self.in_parts = re.compile(f"[{re.escape(''.join(c for c in LATIN if c not in added))}]+").fullmatch
        self.parts = re.compile(PARTS.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)).findall
        self.model, to_bytes = self.tokenizer.model, self.tokenizer.pre_tokenizer[1]
        self.letters = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in LATIN}

    def _tokens(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(encoding.ids, self.kind) for encoding in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """One text of many words is encoded faster than many texts. The marks
        tell the words apart, unless a word gives the mark's token as well or
        the mark isn't one token."""
        tokens = self._tokens([MARK.join(words)])[0]
        marks = np.flatnonzero(np.isin(tokens, self.mark))
        if len(marks) != len(words) - 1:
            return [t.tobytes() for t in self._tokens(words)]
        raw, size = tokens.tobytes(), tokens.itemsize
        starts, ends = [0, *((marks + 1) * size).tolist()], [*(marks * size).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(starts, ends)]

    def _encode_parts(self, word: str) -> bytes:
        """The tokens of a word that can be cut here."""
        lower, known = word.lower(), self.known
        tokens = []
        for part in (lower,) if lower.isalpha() else self.parts(lower):
            if part not in known:
                text = part if part.isascii() else part.translate(self.letters)
                known[part] = array(self.code, [t.id for t in self.model.tokenize(text)]).tobytes()
            tokens.append(known[part])
        return b"".join(tokens)

    def _learn(self, words: list[str]) -> None:
        """Add the tokens of new words to the known ones."""
        whole = []
        for word in words:
            if self.in_parts and self.in_parts(word):
                self.known[word] = self._encode_parts(word)
            else:
                whole.append(word)
        for i in range(0, len(whole), JOINED):
            some = whole[i : i + JOINED]
            self.known.update(zip(some, self._encode_words([w.encode() for w in some])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > 600_000:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self._learn(new)
        # the tokens of all words in their places are one run of bytes
        tokens = pa.array([self.known[w] for w in words], pa.large_binary()).take(places.indices)
        _, ends, raw = tokens.buffers()
        if raw is None:
            return [b""] * len(texts)
        ends = np.frombuffer(ends, "i8")[split.offsets.to_numpy()].tolist()
        return [raw[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_token: int,
    key: str = "doc_id",
    text: str = "text",
    block_tokens: int = 1 << 20,
) -> None:
    """Write the tokens of all texts to ``path``, in the order of ``key``.

    Each shard is one Parquet file. Its rows are blocks of whole documents with
    ``block_tokens`` tokens or somewhat more: the keys, where each document
    ends in the block, and a wavelet matrix of the tokens. ``end_token`` follows
    each document, also NULL and empty ones; documents of one key follow each
    other in any order. ``tokenizer`` is a file that every executor can read,
    of a kind that drops white space.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(shared)
        bits = (words.tokenizer.get_vocab_size() - 1).bit_length()
        end = np.array([end_token], words.kind).tobytes()
        shard, block, size = TaskContext.get().partitionId(), 0, np.dtype(words.kind).itemsize
        keys: list = []
        parts: list[bytes] = []

        def finish() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(parts), words.kind)
            matrix = WaveletMatrix.build(tokens, bits)
            row = {
                "shard": [shard],
                "block": [block],
                "n_tokens": [len(tokens)],
                "keys": [keys],
                "ends": [np.cumsum([len(p) // size for p in parts])],
                "planes": [matrix.planes],
            }
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

        types = [pa.int32(), pa.int32(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.binary())]
        filled = 0
        for batch in by_size(batches, text):
            types[3] = pa.list_(batch[key].type)
            raw = [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in batch[text]]
            for name, ids in zip(batch[key].to_pylist(), words.encode(raw)):
                keys.append(name)
                parts.append(ids + end)
                filled += len(parts[-1]) // size
                if filled >= block_tokens:
                    yield finish()
                    keys, parts, filled, block = [], [], 0, block + 1
        if keys:
            yield finish()

    kind = docs.schema[key].dataType.simpleString()
    blocks = (
        docs.select(key, text)
        .repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .mapInArrow(
            write,
            f"shard int, block int, n_tokens bigint, keys array<{kind}>, ends array<bigint>, "
            "planes array<binary>",
        )
    )
    blocks.write.option("compression", "zstd").parquet(path)


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(shared) -> WordTokenizer:
    """The tokenizer of a broadcast text, built once in each worker process."""
    if hash(shared.value) not in _TOKENIZERS:
        import tempfile

        with tempfile.NamedTemporaryFile("w", suffix=".json", encoding="utf-8") as file:
            file.write(shared.value)
            file.flush()
            _TOKENIZERS[hash(shared.value)] = WordTokenizer(file.name)
    return _TOKENIZERS[hash(shared.value)]


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of written tokens: ``key``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its tokens as
    little-endian unsigned 32-bit integers), each with its end token."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("_in_shard"))
    # one row for each shard
    shards = shards.select(
        "shard", (F.sum("_in_shard").over(Window.orderBy("shard")) - F.col("_in_shard")).alias("_shards")
    )
    before = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    offsets = sizes.withColumn("_blocks", before).join(shards, "shard")
    offsets = offsets.select("shard", "block", (F.col("_blocks") + F.col("_shards")).alias("_before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                matrix = WaveletMatrix(row["planes"][0].as_py(), row["n_tokens"][0].as_py())
                tokens = matrix.tokens().astype("<u4")
                ends = np.array(row["ends"][0].as_py(), "i8")
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                ids = (row["shard"][0].as_py(), row["block"][0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([x] * len(ends), pa.int32()) for x in ids),
                        row["keys"][0].values,
                        *(pa.array(x, pa.int64()) for x in (starts, ends - starts, sums)),
                    ],
                    ["shard", "block", key, "_start", "n_tokens", "ids_crc32"],
                )

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    documents = blocks.mapInArrow(
        read,
        f"shard int, block int, `{key}` {kind}, _start bigint, n_tokens bigint, ids_crc32 bigint",
    )
    return documents.join(offsets, ["shard", "block"]).select(
        key, (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32"
    )
