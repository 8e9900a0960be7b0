"""Column functions: time conversion, hour buckets, map point and tiles."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from cellpulse.functions import  series_label


def test_series_label(spark):
    df = spark.createDataFrame([Row(ne="ALB00001_01", k="RRC_SETUP_SR")])
    assert df.select(series_label(F.col("ne"), F.col("k"))).first()[0] == "alb_rrc_setup_sr"
