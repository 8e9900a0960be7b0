"""Wire-format queries: decode counter messages, encode KPI and anomaly
records, and decode KPI messages back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.codec import (
    decode_counters,
    decode_kpis,
    encode_anomalies,
    encode_kpis,
)
from cellpulse.sources.tables import read_table


def decoded_counter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter message (copies and malformed ones included) as a typed
    counter record with its event time."""
    raw = read_table(spark, data_dir, "counter_messages")
    return decode_counters(raw, keep=["partitionId", "msgOffset"])


def kpi_message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI documents as metrics-topic JSON values."""
    return encode_kpis(read_table(spark, data_dir, "kpi_documents"), keep=["docId"])


def anomaly_message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly documents as anomalies-topic JSON values."""
    return encode_anomalies(read_table(spark, data_dir, "anomaly_documents"), keep=["docId"])


def kpi_messages_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics-topic values made from the KPI documents, decoded again."""
    return decode_kpis(kpi_message_values(spark, data_dir), keep=["docId"])
