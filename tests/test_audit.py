"""Delivery and catalog audits and the area report against their SQL."""

from __future__ import annotations

import pytest

from cellpulse.operators.audit import delivery_audit
from cellpulse.schemas import COUNTER_FILE


def test_delivery_without_readings_is_empty(spark):
    sites = spark.createDataFrame([("A",)], "neId string")
    assert delivery_audit(spark.createDataFrame([], COUNTER_FILE), sites).count() == 0
