"""Dashboard panels and serving-store reads against their SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cellpulse.operators import dashboards as D
from cellpulse.operators.views import match_views
from cellpulse.plans import dashboard_queries as Q

CASES = [
    (Q.kpi_average_tile, "kpi_average_tile"),
    (Q.kpi_slice, "kpi_slice"),
    (Q.top_cities, "top_cities"),
    (Q.top_element_trends, "top_element_trends"),
    (Q.city_kpi_trend, "city_kpi_trend"),
    (Q.kpi_geo_grid, "kpi_geo_grid"),
    (Q.site_layer, "site_layer"),
    (Q.site_bounds, "site_bounds"),
    (Q.kpi_board_controls, "kpi_board_controls"),
    (Q.anomaly_tiles, "anomaly_tiles"),
    (Q.anomaly_tiles_by_city, "anomaly_tiles_by_city"),
    (Q.anomaly_trend, "anomaly_trend"),
    (Q.anomaly_board_controls, "anomaly_board_controls"),
    (Q.anomaly_point_list, "anomaly_point_list"),
    (Q.latest_kpi_documents, "latest_kpi_documents"),
    (Q.anomaly_pages, "anomaly_pages"),
    (Q.saved_view_boards, "saved_view_boards"),
]


def test_top_groups_other_is_row_average(spark):
    docs = spark.createDataFrame(
        [Row(city="A", kpiValue=10.0), Row(city="B", kpiValue=1.0), Row(city="B", kpiValue=1.0),
         Row(city="B", kpiValue=1.0), Row(city="C", kpiValue=5.0), Row(city=None, kpiValue=99.0)]
    )
    got = [tuple(r) for r in D.top_groups(docs, "city", 1).orderBy("rank").collect()]
    assert got == [(1, "A", 10.0, 1), (2, "Other", 2.0, 4)]
    assert [tuple(r) for r in D.top_groups(docs, "city", 3).orderBy("rank").collect()] == [
        (1, "A", 10.0, 1), (2, "C", 5.0, 1), (3, "B", 1.0, 3)]


def test_time_range_prunes_hour_partitions(spark, tmp_path):
    rows = [Row(startTimeTS=f"2026-03-0{d} 10:00:00", kpiValue=1.0) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows).selectExpr("CAST(startTimeTS AS TIMESTAMP) AS startTimeTS", "kpiValue")
    path = str(tmp_path / "store")
    D.hour_column(df).write.partitionBy("hour").parquet(path)
    store = spark.read.parquet(path)
    picked = D.time_range(store, "2026-03-02T00:00:00Z", "2026-03-02T23:59:59Z")
    assert picked.count() == 1
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan


def test_view_lists_admit_exactly_their_entries(spark):
    docs = spark.createDataFrame([("a", "x"), ("b", "x"), ("a ", "y"), (None, "x")], "neId string, kpiName string")
    views = spark.createDataFrame(
        [(1, None, []), (2, ["a", "a", None], None), (3, [None], None), (4, ["a", "b"], ["y"]), (5, [], ["x"])],
        "viewId long, neIds array<string>, kpiNames array<string>",
    )
    seen = match_views(docs, views, {"neIds": "neId", "kpiNames": "kpiName"}).groupBy("viewId").count()
    assert {r.viewId: r["count"] for r in seen.collect()} == {1: 4, 2: 1, 5: 3}
