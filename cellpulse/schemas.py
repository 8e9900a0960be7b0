"""Record schemas. Field names are the wire format and keep their spelling
(including ``comunityName``); every reader uses these explicit schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KPI_DECIMAL = DecimalType(38, 3)

# One reading of one counter on one network element.
COUNTER = StructType(
    [
        StructField("neId", StringType()),
        StructField("neType", StringType()),
        StructField("counterCode", StringType()),
        StructField("counterValue", LongType()),
        StructField("vendorName", StringType()),
        StructField("granularity", IntegerType()),
        StructField("startTime", LongType()),
    ]
)
COUNTER_FIELDS = [f.name for f in COUNTER.fields]

# Counter files carry the arrival time next to the seven message fields.
COUNTER_FILE = StructType(COUNTER.fields + [StructField("receivedAt", TimestampType())])

CATALOG = StructType(
    [
        StructField("kpiId", LongType()),
        StructField("kpiName", StringType()),
        StructField("counterNum", StringType()),
        StructField("counterDen", StringType()),
        StructField("category", StringType()),
        StructField("vendor", StringType()),
        StructField("unit", StringType()),
        StructField("enabled", BooleanType()),
    ]
)

INVENTORY = StructType(
    [
        StructField("neId", StringType()),
        StructField("neName", StringType()),
        StructField("neManufacturer", StringType()),
        StructField("neModel", StringType()),
        StructField("operativeState", StringType()),
        StructField("comunityName", StringType()),
        StructField("provinceName", StringType()),
        StructField("cityName", StringType()),
        StructField("postalCode", StringType()),
        StructField("locationId", StringType()),
        StructField("latitude", FloatType()),
        StructField("longitude", FloatType()),
    ]
)
SITE_FIELDS = [f.name for f in INVENTORY.fields[1:]]

# Grouping key of a KPI value: window start plus the descriptive fields.
KPI_KEY = [
    "startTime",
    "neId",
    "neType",
    "vendorName",
    "granularity",
    "kpiName",
    "category",
    "unit",
]

KPI_BASE = StructType(
    [
        StructField("startTime", LongType()),
        StructField("neId", StringType()),
        StructField("neType", StringType()),
        StructField("vendorName", StringType()),
        StructField("granularity", IntegerType()),
        StructField("kpiName", StringType()),
        StructField("kpiValue", KPI_DECIMAL),
        StructField("category", StringType()),
        StructField("unit", StringType()),
    ]
)

# The 20-field KPI record published to the metrics topic.
KPI_RECORD = StructType(KPI_BASE.fields + INVENTORY.fields[1:])
KPI_FIELDS = [f.name for f in KPI_RECORD.fields]

# The 13-field anomaly record published to the anomalies topic.
ANOMALY_RECORD = StructType(
    [
        StructField("startTime", LongType()),
        StructField("neId", StringType()),
        StructField("neType", StringType()),
        StructField("vendorName", StringType()),
        StructField("kpiName", StringType()),
        StructField("kpiValue", KPI_DECIMAL),
        StructField("category", StringType()),
        StructField("neName", StringType()),
        StructField("comunityName", StringType()),
        StructField("provinceName", StringType()),
        StructField("cityName", StringType()),
        StructField("locationId", StringType()),
        StructField("anomaly", BooleanType()),
    ]
)
ANOMALY_FIELDS = [f.name for f in ANOMALY_RECORD.fields]

# KPI history export used to study and train detectors.
HISTORY = StructType(
    [
        StructField("startTime", LongType()),
        StructField("neId", StringType()),
        StructField("kpiName", StringType()),
        StructField("kpiValue", DoubleType()),
    ]
)

SERIES_KEY = ["neId", "kpiName"]

# Anomalous value ranges (lo, hi] of a fitted isolation forest.
INTERVALS = ArrayType(
    StructType([StructField("lo", DoubleType()), StructField("hi", DoubleType())])
)
