"""Vector codes against a plain version in Python's own integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cellpulse.llm.vector_codes import add_group_error, curve_places, shortlist, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string, row int"


def plain(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = -(-max(len(r[1]) for r in kept) // parts) * parts
    size = width // parts
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = [[math.floor(4096 * float(np.float32(x))) for x in r[1]] + [0] * (width - len(r[1])) for r in kept]
    split = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in split:
                groups.setdefault(near(v[p], books[p])[1], []).append(v[p])
            books[p] = [
                [sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])
            ]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in split]
    out = [(r[0], r[2], [i for _, i in f], min(sum(d for d, _ in f), 2**63 - 1)) for r, f in zip(kept, found)]
    return sorted(out, key=str), books


def made_up(n: int, width: int, odd: bool) -> list[tuple]:
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in centres[i % 5]], i % 5 or None, "x", 1) for i in range(n)]
    rows = [(i, [float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    if odd:
        rows += [(rows[3][0], rows[3][1], 1, "x", 1)] * 40  # one vector many times
        rows += [(900, None, 1, "x", 1), (901, [1.0, None] * (width // 2), 1, "x", 1)]
        rows += [(902, [math.nan] * width, 1, "x", 1), (903, [math.inf] * width, 1, "x", 1)]
        rows += [(None, [0.5] * width, 2, "x", 1), (904, [0.25] * (width - 3), 2, "x", 1), (905, [], None, "x", 1)]
    return rows


@pytest.mark.parametrize("n,width,odd", [(700, 64, True), (5, 16, False), (60, 8, True)])
def test_codes_equal_plain_version(spark, n, width, odd):
    rows = made_up(n, width, odd)
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), carry=("label",))
    want, want_books = plain(rows)
    assert books.tolist() == want_books
    assert sorted([(r["vec_id"], r["label"], r["codes"], r["error"]) for r in coded.collect()], key=str) == want


def test_huge_components_stay_exact(spark):
    rows = [(i, [float(np.float32(3e30 * (i % 7) + 1)), -1.5 * i], i % 2, "x", 1) for i in range(40)]
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA), parts=2, entries=3, carry=("label",))
    want, want_books = plain(rows, parts=2, entries=3)
    assert books.tolist() == want_books
    assert sorted([(r["vec_id"], r["label"], r["codes"], r["error"]) for r in coded.collect()], key=str) == want


def test_errors_add_up_by_label(spark):
    coded, _ = vector_codes(spark.createDataFrame(made_up(60, 8, True), SCHEMA), carry=("label",))
    got = add_group_error(coded, "label").collect()
    for label in {r["label"] for r in got}:
        rows = [r for r in got if r["label"] == label]
        assert {r["group_error"] for r in rows} == {sum(r["error"] for r in rows)}


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, "x", 1)]):
        coded, _ = vector_codes(spark.createDataFrame(rows, SCHEMA), carry=("label",))
        assert coded.count() == 0 and add_group_error(coded, "label").count() == 0


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        places = curve_places(cells, bits)
        walk = cells[np.argsort(places)]
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_shortlist_keeps_every_nearest_entry():
    rng = np.random.default_rng(3)
    for _ in range(200):
        book = rng.integers(-20, 20, (6, 3))
        values = rng.integers(-20, 20, 3) + rng.integers(0, 6, (30, 3))
        few = shortlist(values.min(axis=0), values.max(axis=0), book)
        best = ((values[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        assert set(best) <= set(few)
