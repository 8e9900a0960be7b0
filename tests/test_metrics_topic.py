"""Streams over the keyed metrics topic. All messages are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from cellpulse.streaming.metrics_loader import read_metrics, read_quarantine, run_metrics_loader

NOW = {"availableNow": True}
MESSAGE = "key binary, value binary, partitionId int, msgOffset bigint"
HOUR = 3_600_000
BAD = ["", '{"neId":"A"', '{"neId":"A"}', '{"startTime":9300000000000000}', '{"startTime":0}]', "7"]


def message(offset: int, start: int, value, partition: int = 0, **fields) -> tuple:
    record = {"startTime": start, "neId": "A", "kpiName": "K", "kpiValue": value, **fields}
    key = json.dumps([start, "A", "K"]).encode()
    return (key, json.dumps({k: v for k, v in record.items() if v is not None}).encode(), partition, offset)


def stream(spark, path: str, files: list[list[tuple]]):
    for rows in files:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(path)


def test_loader_result_does_not_depend_on_triggers(spark, tmp_path):
    rng = random.Random(4)
    rows = [message(i, HOUR * rng.randrange(6), i / 7, city=None, cityName=rng.choice(["X", None])) for i in range(60)]
    rows += [(b"bad", text.encode(), 1, i) for i, text in enumerate(BAD)]
    want = {}
    for key, value, _, offset in rows[:60]:
        want[key] = max(want.get(key, (-1,)), (offset, json.loads(value).get("cityName")))
    results = []
    for run, size in enumerate((66, 11)):
        rng.shuffle(rows)
        path = f"{tmp_path}/{run}"
        source = stream(spark, f"{path}/topic", [rows[i : i + size] for i in range(0, len(rows), size)])
        for checkpoint in ("first", "again"):  # the second one starts from the first message
            run_metrics_loader(source, f"{path}/kpis", f"{path}/bad", f"{path}/{checkpoint}", NOW).awaitTermination()
        found = read_metrics(spark, f"{path}/kpis")
        assert {bytes(r["key"]): (r["msgOffset"], r["cityName"]) for r in found.collect()} == want
        quarantine = read_quarantine(spark, f"{path}/bad").collect()
        assert sorted((r["msgOffset"], bytes(r["value"]).decode()) for r in quarantine) == list(enumerate(BAD))
        results.append(sorted(found.select("key", "kpiValue", "hour", "startTimeTS").collect()))
    assert results[0] == results[1]


def test_repeated_start_stores_nothing_new(spark, tmp_path):
    source = stream(spark, f"{tmp_path}/topic", [[message(1, 0, 1), message(2, 0, 2)], [message(0, 0, 3)]])
    for checkpoint in "ab":
        run_metrics_loader(source, f"{tmp_path}/kpis", f"{tmp_path}/bad", f"{tmp_path}/{checkpoint}", NOW).awaitTermination()
    assert [r["msgOffset"] for r in spark.read.parquet(f"{tmp_path}/kpis").collect()] == [2]
