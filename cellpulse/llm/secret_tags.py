"""Find secrets in texts: known forms by pattern, and others with a
linear-chain conditional random field over the tokens that may hold one."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered_columns, stored

#: Known forms: what may match, and how long the match or its value must be.
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ["assign", "access", "hex", "tagged"]

#: Characters of tokens; all others become spaces of the same length.
TOKEN = bytes(c if chr(c).isalnum() and c < 128 or c in b"+/_.-" or c >= 128 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")

#: What no plain word holds: a digit, or a capital after a small letter.
MIXED = re.compile(rb"[0-9]|[a-z][A-Z]")

#: A secret is looked for in so many tokens after one of the names.
REACH = 3
OUTSIDE, BEGIN, INSIDE = range(3)
LETTERS, DIGITS = string.ascii_letters, string.digits


def known_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """Kind, start and end in bytes of every match, per kind from the left."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(2, *m.span()) for m in HEX.finditer(text)]


def _shape(token: bytes) -> list[str]:
    kinds = [
        "d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s"
        for c in token.decode("latin-1")
    ]
    turns = sum(a != b for a, b in zip(kinds, kinds[1:]))
    mixed = "".join(sorted(set(kinds)))
    size = min(len(token) // 4, 8)
    part = max(map(len, re.split(rb"[^A-Za-z0-9]", token)))
    return [
        f"size={size}",
        f"kinds={mixed}",
        f"kinds,size={mixed},{size}",
        f"turns={8 * turns // len(token)}",
        f"kinds,turns={mixed},{8 * turns // len(token)}",
        f"distinct={min(len(set(token)) // 3, 6)}",
        f"part={min(part // 4, 6)}",
        f"dots={min(token.count(b'.'), 3)}",
    ]


def _candidates(text: bytes, spaced: bytes, shortest: int) -> list[tuple[int, int, int]]:
    """Start and end of every token that may be secret, and how many tokens
    before it a secret's name stands (0: none near)."""
    found: dict[int, tuple[int, int]] = {}
    end = 0
    while mixed := MIXED.search(text, end):
        start = spaced.rfind(b" ", end, mixed.start()) + 1 or end
        end = spaced.find(b" ", mixed.start())
        end = len(text) if end < 0 else end
        found[start] = (end, 0)
    low = text.lower()
    for name in NAMES:
        at = low.find(name)
        while at >= 0:
            after = spaced.find(b" ", at)
            words = WORD.finditer(spaced, after) if after >= 0 else iter(())
            for steps, word in zip(range(1, REACH + 1), words):
                near = found.get(word.start(), (0, 0))[1] or steps
                found[word.start()] = (word.end(), min(near, steps))
            at = low.find(name, at + len(name))
    kept = []
    for start, (end, steps) in sorted(found.items()):
        end = start + len(text[start:end].rstrip(b".-"))  # the end of a sentence
        if end - start >= shortest:
            kept.append((start, end, steps))
    return kept


def chains(text: bytes, shortest: int = 6) -> list[list[tuple[int, int, list[str]]]]:
    """Runs of neighbouring tokens that may be secret, with their features.

    These are tokens of ``shortest`` characters with a digit or a capital inside,
    and any others of this length soon after a secret's name. Plain words
    elsewhere are outside, so that tagging these runs, each between two such
    words, gives the same tags as tagging the whole text.
    """
    spaced = text.translate(TOKEN)
    found: list[list[tuple[int, int, list[str]]]] = []
    for start, end, steps in _candidates(text, spaced, shortest):
        before = spaced[max(0, start - 40) : start].split()
        after = spaced[end : end + 40].split()
        mark = text[max(0, start - 3) : start].strip()[-1:].decode("latin-1")
        features = [
            *_shape(text[start:end]),
            f"before={before[-1].lower().decode('latin-1') if before else ''}",
            f"after={after[0].lower().decode('latin-1') if after else ''}",
            f"mark={'' if mark.isalnum() else mark}",
            f"named={steps}",
            f"named,size={steps > 0},{min((end - start) // 4, 8)}",
            f"many={min(len(found), 4)}",
            f"long={min(len(text) // 2000, 4)}",
        ]
        if found and not spaced[found[-1][-1][1] : start].strip(b" .-"):
            found[-1].append((start, end, features))
        else:
            found.append([(start, end, features)])
    return found


class ChainField:
    """Conditional random field with the tags outside, begin and inside."""

    def __init__(self, features: list[str]):
        self.index = {f: i for i, f in enumerate(features)}
        self.weights = np.zeros((len(features) + 1, 3))  # the last row stays 0
        self.steps = np.zeros((3, 3))

    def rows(self, chain: list[list[str]]) -> np.ndarray:
        unknown = len(self.index)
        return np.array([[self.index.get(f, unknown) for f in token] for token in chain])

    def _path_steps(self) -> np.ndarray:
        steps = self.steps.copy()
        steps[OUTSIDE, INSIDE] = -1e9  # a secret begins with its first token
        return steps

    def tag(self, chain: list[list[str]]) -> list[int]:
        """The likeliest tags (Viterbi); outside tokens lie on both sides."""
        scores = self.weights[self.rows(chain)].sum(1)
        steps, best, back = self._path_steps(), None, []
        for score in scores:
            reach = steps[OUTSIDE][None] if best is None else best[:, None] + steps
            back.append(reach.argmax(0))
            best = reach.max(0) + score
        tags = [int((best + steps[:, OUTSIDE]).argmax())]
        for step in reversed(back[1:]):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def fit(self, chains: list[tuple[list[list[str]], list[int]]], epochs: int = 150, rate: float = 0.5, decay: float = 1e-3) -> ChainField:
        """Raise the likelihood of the given tags by gradient steps, each over
        all chains; those of one length are handled together."""
        groups: dict[int, list] = {}
        for chain, tags in chains:
            groups.setdefault(len(tags), []).append((self.rows(chain), tags))
        stacked = [(np.array([r for r, _ in g]), np.array([t for _, t in g])) for g in groups.values()]
        speed_w, speed_s = np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)
        for _ in range(epochs):
            up_w, up_s = -decay * self.weights, -decay * self.steps
            for rows, tags in stacked:
                self._gradient(rows, tags, up_w, up_s, len(chains))
            up_w[-1] = 0
            speed_w += up_w**2
            speed_s += up_s**2
            self.weights += rate * up_w / np.sqrt(speed_w)
            self.steps += rate * up_s / np.sqrt(speed_s)
        return self

    def _gradient(self, rows: np.ndarray, tags: np.ndarray, up_w: np.ndarray, up_s: np.ndarray, total: int) -> None:
        """Add the given tags' counts, less those the model expects."""
        steps = self._path_steps()
        scores = self.weights[rows].sum(2)
        n, length = tags.shape
        sums = lambda x, axis: np.logaddexp.reduce(x, axis)
        ahead = [steps[OUTSIDE] + scores[:, 0]]
        for i in range(1, length):
            ahead.append(sums(ahead[-1][:, :, None] + steps, 1) + scores[:, i])
        behind = [np.broadcast_to(steps[:, OUTSIDE], (n, 3))]
        for i in range(length - 1, 0, -1):
            behind.insert(0, sums(steps + (behind[0] + scores[:, i])[:, None, :], 2))
        norm = sums(ahead[-1] + behind[-1], 1)
        for i in range(length):
            expected = np.exp(ahead[i] + behind[i] - norm[:, None])
            change = (np.eye(3)[tags[:, i]] - expected) / total
            np.add.at(up_w, rows[:, i], change[:, None, :])
            if i:
                pair = ahead[i - 1][:, :, None] + steps + (scores[:, i] + behind[i])[:, None, :]
                up_s -= np.exp(pair - norm[:, None, None]).sum(0) / total
                np.add.at(up_s, (tags[:, i - 1], tags[:, i]), 1 / total)


def _tagged(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[list[list[str]], list[int]]]:
    """The text's chains with the tags that the secret ``spans`` give them."""
    out = []
    for chain in chains(text):
        tags, last = [], None
        for start, end, _ in chain:
            span = next((s for s in spans if s[0] < end and start < s[1]), None)
            tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
            last = span
        out.append(([f for _, _, f in chain], tags))
    return out


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(2, 5)))


def _random_key(rng: random.Random) -> bytes:
    small, large = LETTERS[:26] + DIGITS, LETTERS[26:] + DIGITS
    both = LETTERS + DIGITS
    letters = rng.choice([small, large, both, both + "-_", both + "+/"])
    return "".join(rng.choices(letters, k=rng.randint(10, 48))).encode()


def _password(rng: random.Random) -> bytes:
    """Some words with dashes, or one with other signs inside and digits."""
    if rng.random() < 0.3:
        return "-".join(_word(rng) for _ in range(rng.randint(3, 5))).encode()
    signs = [
        c.upper() if rng.random() < 0.2 else rng.choice(DIGITS + "-_") if rng.random() < 0.2 else c
        for c in _word(rng)
    ]
    return ("".join(signs) + "".join(rng.choices(DIGITS, k=rng.randint(1, 4)))).encode()


def _plain_path(rng: random.Random) -> bytes:
    """Words and numbers as in addresses and names of files."""
    parts = [_word(rng) if rng.random() < 0.6 else str(rng.randrange(10**8)) for _ in range(rng.randint(2, 7))]
    joints = rng.choice(["/", "_", ".", "/.", "/-", "_."])
    start = rng.choice(["", "//", "//www.", "/", _word(rng).upper() + "_"])
    return (start + "".join(p + rng.choice(joints) for p in parts) + _word(rng)[:3]).encode()


def _labelled(text: bytes, variants: int = 12) -> list[tuple[list[list[str]], list[int]]]:
    """Chains with the tags that the known forms give them.

    As these forms are few, each secret is also learnt with others in its place.
    Random keys stand without a name half of the time, so that their shape has to
    count; passwords look more like product names and are secret only after one.
    Addresses and names of files, and plain words after a name, are no secrets.
    """
    spans = known_secrets(text)
    out = _tagged(text, [s[1:] for s in spans])
    for kind, start, end in spans:
        rng = random.Random(text[start:end])
        given = ASSIGN.match(text, start) if kind == 0 else None
        before, after = text[max(0, start - 60) : start], text[end : end + 60]
        names = [text[start : given.start(2)], given[1] + b" ", given[1] + b" is "] if given else [b""]
        for _ in range(variants):
            key = rng.random() < 0.6 or not given
            value = _random_key(rng) if key else _password(rng)
            name = b"" if key and rng.random() < 0.5 else rng.choice(names)
            at = len(before) + len(name)
            new = _tagged(before + name + value + after, [(at, at + len(value))])
            out += [c for c in new if any(c[1])]
        for _ in range(variants // 3):
            for plain in (_plain_path(rng), _password(rng)):
                out += _tagged(before + b" " + plain + b" " + after[-30:], [])
        if given:
            words = WORD.findall((before + after).translate(TOKEN))
            for word in words:
                out += _tagged(given[1] + b" " + word + b" " + words[0], [])
    return out


def fit_tagger(docs: DataFrame, text: str = "text", chains_each: int = 3000) -> ChainField:
    """Train the field on tokens that the known forms mark as secret or not.

    It learns from ``chains_each`` chains at most with a secret and as many
    without, drawn by hash from all documents. Without any of the first it
    tags nothing.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (any(tags), tags, ["\n".join(f) for f in chain])
                for value in batch[text]
                if value.is_valid
                for chain, tags in _labelled(value.as_buffer().to_pybytes())
            ]
            columns = zip(*found) if found else ([], [], [])
            types = (pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)], ["secret", "tags", "chain"]
            )

    found = docs.select(text).mapInArrow(
        collect, "secret boolean, tags array<int>, chain array<string>"
    )
    # copies of one text would fill the sample with the same chains
    drawn = found.groupBy(F.xxhash64("chain", "tags").alias("order")).agg(
        *[F.first(c).alias(c) for c in ("secret", "tags", "chain")]
    )
    drawn = stored(drawn, "tagger-chains")
    sample = [
        ([t.split("\n") for t in r["chain"]], r["tags"])
        for secret in (True, False)
        for r in drawn.where(F.col("secret") == secret).orderBy("order").limit(chains_each).collect()
    ]
    features = sorted({f for chain, _ in sample for token in chain for f in token})
    field = ChainField(features)
    return field.fit(sample) if any(any(tags) for _, tags in sample) else field


def all_secrets(text: bytes, field: ChainField) -> list[tuple[int, int, int]]:
    """Known secrets, and tagged ones that touch none of them, by start."""
    spans = known_secrets(text)
    added: list[tuple[int, int, int]] = []
    for chain in chains(text):
        tags = field.tag([f for _, _, f in chain])
        for (start, end, _), tag in zip(chain, tags):
            if tag == BEGIN:
                added.append((3, start, end))
            elif tag == INSIDE:
                added[-1] = (3, added[-1][1], end)
    known = list(spans)
    spans += [a for a in added if not any(s[1] < a[2] and a[1] < s[2] for s in known)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def find_secrets(
    docs: DataFrame, field: ChainField, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``secrets``: kind, start and end (exclusive, in code points)
    of every secret, by start and then kind. NULL and empty texts have none;
    repeated rows are returned each time."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch[text]:
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                place = (lambda at: at) if raw.isascii() else (lambda at: len(raw[:at].decode("utf-8", "ignore")))
                found.append(
                    [(KINDS[k], place(a), place(b)) for k, a, b in all_secrets(raw, shared.value)]
                )
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(found, pa.list_(kind))], [key, "secrets"])

    of = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        find, f"`{key}` {of}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )


def redact_secrets(
    docs: DataFrame, field: ChainField, text: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """The same rows and columns, with ``mark`` in place of every secret."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    at = docs.columns.index(text)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(at):
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                kept, end = [], 0
                for _, start, stop in all_secrets(raw, shared.value):
                    if stop > end:
                        kept += [raw[end:start], mark.encode()] if start >= end else []
                        end = stop
                texts.append(b"".join([*kept, raw[end:]]).decode() if value.is_valid else None)
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    plain = numbered_columns(docs)  # names with dots can't be mapped
    return plain.mapInArrow(redact, plain.schema).toDF(*docs.columns)
