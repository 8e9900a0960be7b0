"""Series profiling and preparation: SQL comparisons and hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cellpulse.operators import series as S
from cellpulse.plans import series_queries as Q
from cellpulse.schemas import HISTORY

CASES = [
    (Q.overview, "series_overview"),
    (Q.describe, "series_describe"),
    (Q.value_histogram, "series_histogram"),
    (Q.box, "series_box"),
    (Q.nulls, "series_nulls"),
    (Q.fill_check, "series_fill_check"),
    (Q.head, "series_head"),
    (Q.interpolated, "series_interpolate"),
    (Q.split_parts, "series_split"),
    (Q.standardised, "series_zscore"),
    (Q.windows_of_96, "series_sequences"),
]


def _series(spark, values, times=None, ne="A", kpi="K"):
    times = times or [i * 900_000 for i in range(len(values))]
    return spark.createDataFrame(
        [Row(startTime=t, neId=ne, kpiName=kpi, kpiValue=v) for t, v in zip(times, values)], HISTORY
    )


def test_interpolate_example(spark):
    hist = _series(spark, [None, 10.0, None, 40.0, None], [0, 900_000, 1_800_000, 3_600_000, 4_500_000])
    got = [r["kpiValue"] for r in S.interpolate(hist).orderBy("position").collect()]
    assert got == [None, 10.0, 20.0, 40.0, 40.0]


@pytest.mark.parametrize("n,parts", [(10, (7, 1, 2)), (11, (7, 2, 2)), (100, (70, 15, 15)), (101, (70, 15, 16))])
def test_split_sizes(spark, n, parts):
    got = {r["split"]: r["c"] for r in S.split(_series(spark, [1.0] * n)).groupBy("split").count().withColumnRenamed("count", "c").collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == parts


def test_zscore_example(spark):
    # 10 rows: 7 train, 1 validation, 2 test; train 1,2,3 repeated keeps mean 2
    z = S.zscore(_series(spark, [1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 2.0, 5.0, 9.0, 9.0]))
    got = {r["position"]: r["z"] for r in z.collect()}
    assert sorted(got) == list(range(1, 9))
    assert got[1] == pytest.approx(-1 / 0.816496580927726) and got[7] == 0.0


def test_sequences_example(spark):
    df = spark.createDataFrame(
        [Row(neId="A", kpiName="K", split="train", position=i, startTime=i, z=float(i)) for i in (1, 2, 3, 4)]
    )
    got = [list(r["z"]) for r in S.sequences(df, steps=3).orderBy("first_position").collect()]
    assert got == [[1.0, 2.0, 3.0], [2.0, 3.0, 4.0]]


def test_quartiles_and_box_example(spark):
    hist = _series(spark, [1.0, 2.0, 3.0, 10.0])
    d = S.describe_series(hist).collect()[0]
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    b = S.box_stats(hist).collect()[0]
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1.0, 3.0, 1)


@pytest.mark.parametrize("n,rows", [(19, 0), (40, 2)])
def test_head_sizes(spark, n, rows):
    assert S.head_fraction(_series(spark, [1.0] * n)).count() == rows


def test_histogram_flat_series(spark):
    out = S.histogram(_series(spark, [4.0, 4.0, 4.0])).orderBy("bin").collect()
    assert len(out) == 30 and out[15]["count"] == 3 and sum(r["count"] for r in out) == 3
    assert out[0]["lower"] == pytest.approx(3.5)


def test_approx_quartiles_are_values_within_rank_error(spark, sf_small):
    hist = Q._history(spark, sf_small)
    approx = {(r["neId"], r["kpiName"]): r for r in Q.describe_approx(spark, sf_small).collect()}
    values = {}
    for r in hist.where("kpiValue IS NOT NULL").collect():
        values.setdefault((r["neId"], r["kpiName"]), []).append(r["kpiValue"])
    for key, vs in values.items():
        vs.sort()
        row = approx[key]
        assert row["count"] == len(vs) and row["min"] == vs[0] and row["max"] == vs[-1]
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = [i for i, v in enumerate(vs) if v == row[name]]
            assert ranks, (key, name)
            target = p * (len(vs) - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(vs) + 1e-9


def test_chunk_borders_carry_values(spark):
    week = 7 * 24 * 3600 * 1000
    times = [week - 900_000, week, week + 900_000, 3 * week, 3 * week + 900_000]
    hist = _series(spark, [10.0, None, None, None, 50.0], times)
    got = [r["kpiValue"] for r in S.interpolate(hist).orderBy("position").collect()]
    want = [10.0, 10.0 + 40.0 * 900_000 / (2 * week + 1_800_000), 10.0 + 40.0 * 1_800_000 / (2 * week + 1_800_000), None, 50.0]
    assert got[:3] == pytest.approx(want[:3]) and got[4] == 50.0
    assert got[3] == pytest.approx(10.0 + 40.0 * (3 * week - week + 900_000) / (2 * week + 1_800_000))
    assert [r["position"] for r in S.with_positions(hist).orderBy("startTime").collect()] == [1, 2, 3, 4, 5]


def test_sequences_across_chunks_equal_whole(spark):
    df = spark.createDataFrame(
        [Row(neId="A", kpiName="K", split="train", position=i, startTime=i, z=float(i)) for i in range(1, 41)]
    )
    whole = {r["first_position"]: list(r["z"]) for r in S.sequences(df, steps=5, chunk_rows=1000).collect()}
    cut = {r["first_position"]: list(r["z"]) for r in S.sequences(df, steps=5, chunk_rows=6).collect()}
    assert whole == cut and len(whole) == 36
