"""Checks of what the network delivers: missing and repeated readings, and
formulas whose counters never arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.kpi import DAY_MS, WINDOW_MS, window_start_ms
from cellpulse.operators.catalog import formula_codes
from cellpulse.schemas import COUNTER_FIELDS

PERIODS = DAY_MS // WINDOW_MS


def delivery_audit(readings: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row for every element and UTC day on which anything was delivered.

    ``repeats`` counts readings that equal another one but for their arrival.
    ``periods`` are the quarter hours with a reading: each sets one bit of two
    numbers, so they need no distinct count and no shuffle of their own.
    Elements without readings, and those missing from the inventory, are
    listed too.
    """
    day = window_start_ms(F.col("startTime"), DAY_MS).alias("day")
    different = readings.groupBy(*COUNTER_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.max("receivedAt").alias("receivedAt")
    )
    period = F.floor(F.pmod("startTime", F.lit(DAY_MS)) / WINDOW_MS).cast("int")
    half = PERIODS // 2
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("period") % half)
    delivered = (
        different.select("neId", day, period.alias("period"), "copies", "receivedAt")
        .groupBy("neId", "day")
        .agg(
            F.sum("copies").alias("readings"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.bit_or(F.when(F.col("period") < half, bit)).alias("early"),
            F.bit_or(F.when(F.col("period") >= half, bit)).alias("late"),
            F.max("receivedAt").alias("last_received"),
        )
    )
    elements = (
        readings.select("neId", F.lit(False).alias("in_inventory"))
        .unionByName(inventory.select("neId", F.lit(True).alias("in_inventory")))
        .groupBy("neId")
        .agg(F.max("in_inventory").alias("in_inventory"))
    )
    days = readings.select(day).distinct().agg(F.collect_list("day").alias("days"))
    expected = elements.select("neId", "in_inventory", days.scalar().alias("days")).select(
        "neId", "in_inventory", F.explode("days").alias("day")
    )
    rows = expected.unionByName(delivered, allowMissingColumns=True).groupBy("neId", "day")

    def ones(half_day: str) -> Column:
        return F.coalesce(F.bit_count(F.max(half_day)), F.lit(0))

    periods = (ones("early") + ones("late")).cast("long")
    return rows.agg(
        F.max("in_inventory").alias("in_inventory"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeats"),
        periods.alias("periods"),
        (PERIODS - periods).alias("missing"),
        F.max("last_received").alias("last_received"),
    )


def catalog_audit(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """For each counter that a formula names, enabled or not, how many readings
    carry exactly its code and vendor (``matched``, from so many ``elements``),
    and how many more would if case and outer spaces didn't count (``near``).

    Readings are counted per code and vendor first; only these few counts are
    joined with the catalog."""
    codes = formula_codes(catalog)
    usage = readings.groupBy(
        F.col("counterCode").alias("_code"), F.col("vendorName").alias("_vendor")
    ).agg(F.count(F.lit(1)).alias("_matched"), F.count_distinct("neId").alias("_elements"))

    def plain(name: str) -> Column:
        return F.lower(F.trim(name))

    alike = usage.groupBy(plain("_code").alias("_plain_code"), plain("_vendor").alias("_plain_vendor")).agg(
        F.sum("_matched").alias("_alike")
    )
    found = codes.join(
        usage, (F.col("counterCode") == F.col("_code")) & (F.col("vendor") == F.col("_vendor")), "left"
    ).join(
        alike,
        (plain("counterCode") == F.col("_plain_code")) & (plain("vendor") == F.col("_plain_vendor")),
        "left",
    )
    matched = F.coalesce("_matched", F.lit(0))
    return found.select(
        "kpiId",
        "operator",
        "kpiName",
        "vendor",
        "enabled",
        "counterCode",
        matched.alias("matched"),
        F.coalesce("_elements", F.lit(0)).alias("elements"),
        (F.coalesce("_alike", F.lit(0)) - matched).alias("near"),
    )
