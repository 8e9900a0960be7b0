"""Dashboard panels of the KPI and anomaly boards, over one week of the
serving store (documents as stored, revisions included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import dashboards as D
from cellpulse.operators.serving import latest_revision
from cellpulse.operators.views import view_boards
from cellpulse.sources.tables import read_table

WEEK_START = "2026-03-02T00:00:00Z"
WEEK_END = "2026-03-08T23:59:59.999999Z"

# Control chains of the two boards, in display order.
KPI_BOARD_CHAIN = ["category", "kpiName", "cityName", "locationId", "neId"]
ANOMALY_BOARD_CHAIN = ["category", "kpiName", "neId", "cityName"]


def _kpi_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_documents")


def _anomaly_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomaly_documents")


def kpi_average_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average RRC setup success rate of the week."""
    docs = D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END, {"kpiName": ["RRC_SETUP_SR"]})
    return D.kpi_average(docs)


def kpi_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of two categories in two cities on one day."""
    docs = D.panel_input(
        _kpi_docs(spark, data_dir),
        "2026-03-03T00:00:00Z",
        "2026-03-03T23:59:59.999999Z",
        {"category": ["Accessibility", "Mobility"], "cityName": ["Albarossa", "Valdelumbre"]},
    )
    return docs.select("docId", "startTimeTS", "neId", "kpiName", "kpiValue", "category", "cityName", "locationId")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cities with the highest average downlink volume, plus 'Other'."""
    docs = D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END, {"kpiName": ["DL_PDCP_VOLUME"]})
    return D.top_groups(docs, "cityName", 10)


def top_element_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute RRC setup trends of the ten best elements, plus 'Other'."""
    docs = D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END, {"kpiName": ["RRC_SETUP_SR"]})
    return D.top_trends(docs, "neId", WEEK_START, WEEK_END, k=10, minutes=15)


def city_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute call-drop-rate trend of one city, empty periods as gaps."""
    docs = D.panel_input(
        _kpi_docs(spark, data_dir), WEEK_START, WEEK_END,
        {"kpiName": ["CALL_DROP_RATE"], "cityName": ["Albarossa"]},
    )
    return D.trend(docs, WEEK_START, WEEK_END, minutes=15)


def kpi_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average downlink volume per zoom-6 map tile inside the map box."""
    docs = D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END, {"kpiName": ["DL_PDCP_VOLUME"]})
    return D.geo_grid(D.within_bounds(docs, (36.0, 44.0), (-10.0, 4.0)), zoom=6)


def site_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled site positions of the week's documents."""
    return D.site_points(D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END))


def site_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of the week's site positions."""
    return D.map_bounds(site_layer(spark, data_dir))


def kpi_board_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options of the KPI board's controls for one category and one city."""
    docs = D.panel_input(_kpi_docs(spark, data_dir), WEEK_START, WEEK_END)
    return D.control_options(
        docs, KPI_BOARD_CHAIN, {"category": ["Accessibility"], "cityName": ["Peñafuerte"]}
    )


def anomaly_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly board tiles for the call drop rate."""
    docs = D.panel_input(_anomaly_docs(spark, data_dir), WEEK_START, WEEK_END, {"kpiName": ["CALL_DROP_RATE"]})
    return D.anomaly_summary(docs)


def anomaly_tiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly board tiles per city."""
    docs = D.panel_input(_anomaly_docs(spark, data_dir), WEEK_START, WEEK_END)
    return D.anomaly_summary(docs, by=["cityName"])


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downlink-volume trend of the hot cell with anomaly markers of all
    documents."""
    all_docs = _anomaly_docs(spark, data_dir)
    docs = D.panel_input(
        all_docs, WEEK_START, WEEK_END, {"kpiName": ["DL_PDCP_VOLUME"], "neId": ["ALB00000_01"]}
    )
    line = D.trend(docs, WEEK_START, WEEK_END, minutes=15)
    markers = D.anomaly_markers(all_docs, WEEK_START, WEEK_END, minutes=15)
    return line.join(markers, "bucket", "left").select(
        "bucket", "kpi_average", F.coalesce("anomalies", F.lit(0)).alias("anomalies")
    )


def anomaly_board_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options of the anomaly board's controls for the call drop rate."""
    docs = D.panel_input(_anomaly_docs(spark, data_dir), WEEK_START, WEEK_END)
    return D.control_options(docs, ANOMALY_BOARD_CHAIN, {"kpiName": ["CALL_DROP_RATE"]})


def anomaly_point_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged documents of the week with their values."""
    docs = D.anomalies_only(D.panel_input(_anomaly_docs(spark, data_dir), WEEK_START, WEEK_END))
    return docs.select("docId", "startTimeTS", "neId", "kpiName", "kpiValue", "category", "cityName")


def anomaly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly board's table: flagged documents of the week, newest first,
    100 to a page."""
    return D.paged(anomaly_point_list(spark, data_dir), page_size=100)


def saved_view_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall average and ten best cities for every saved view."""
    return view_boards(_kpi_docs(spark, data_dir), read_table(spark, data_dir, "board_views"))


def latest_kpi_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI store with only the latest revision of every key."""
    return latest_revision(_kpi_docs(spark, data_dir))
