"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from cellpulse.llm import similar_sets
from cellpulse.llm.similar_sets import shingle_sets, similar_documents

SCHEMA = "doc_id bigint, text string, size int, id string, component string"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= 85 * len(one | two):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), names[g], r[0] == names[g]) for r, s, g in zip(rows, sets, group))


def made_up() -> list[tuple]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 9)))
    shared = [word() for _ in range(60)]
    texts = []
    for n in [3, 5, 30, 80, 80, 200, 200, 1000] * 4:
        words = [word() for _ in range(n)]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):  # copies of copies, some near the limit
            words = list(words)
            for _ in range(rng.randint(1, max(n // 70, 1))):
                words[rng.randrange(n)] = word().upper()
            texts.append("\n".join(words))
        texts.append(" ".join(words + shared))
    texts += [None, "", " \t\n", "One", "one ", "x" * 99_999, "word " * 50_000, texts[3], texts[3]]
    rows = [(i, t, 1, "clash", None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:3]


@pytest.mark.parametrize("node_rows", [400, 8])
def test_groups_equal_all_pairs(spark, monkeypatch, node_rows):
    monkeypatch.setattr(similar_sets, "NODE_ROWS", node_rows)
    rows = made_up()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(tuple(r) for r in got) == plain(rows)


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "NODE_ROWS", 20)
    rng = random.Random(2)
    base = [str(rng.random()) for _ in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        words[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(words), 1, "", ""))
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in got} == {0} and sum(r["kept"] for r in got) == 1


def test_sets_of_slices():
    texts = pa.array(["a b c d e f", None, "A b  c d\te F", "", "c d", "dc"])
    sets = shingle_sets(texts[1:], 5)
    assert [len(s) for s in sets] == [0, 2, 0, 1, 1]
    assert sets[1].tolist() == shingle_sets(texts[:1], 5)[0].tolist() and sets[3][0] != sets[4][0]


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert similar_documents(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)).first()["kept"]
