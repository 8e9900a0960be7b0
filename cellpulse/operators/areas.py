"""Daily KPIs of whole areas, from summed counters: averaging the percentages of
elements would give a quiet cell the weight of a busy one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.kpi import DAY_MS, kpi_value
from cellpulse.operators.catalog import counter_roles
from cellpulse.operators.kpi import match_counters, sum_counters
from cellpulse.operators.sizing import MAX_INVENTORY_ROWS, bounded_broadcast
from cellpulse.schemas import COUNTER_FIELDS

#: Areas from the widest to the narrowest, with the column that names each.
AREAS = {"community": "comunityName", "province": "provinceName", "city": "cityName"}
_KPI = ["granularity", "kpiName", "category", "unit"]


def area_kpis(counters: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """KPIs per UTC day of the network and of each community, province and city.

    Names below a row's level are NULL; so is the name of an area that the
    inventory doesn't tell. ``elements`` counts the network elements behind a
    value. Counters are summed per element first, so only one row for each
    element, day and KPI is joined with its site and counted at the four levels.
    """
    matched = match_counters(counters.select(*COUNTER_FIELDS), counter_roles(catalog))
    daily = sum_counters(matched, DAY_MS, ["startTime", "neId", *_KPI])
    sites = bounded_broadcast(inventory.select("neId", *AREAS.values()), MAX_INVENTORY_ROWS)
    names = list(AREAS.values())
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            *[(F.col(n) if i < depth else F.lit(None).cast("string")).alias(n) for i, n in enumerate(names)],
        )
        for depth, level in enumerate(["network", *AREAS])
    ]
    counted = daily.join(sites, "neId", "left").select(
        "neId", F.col("startTime").alias("day"), *_KPI, "num", "den", F.inline(F.array(*levels))
    )
    sums = counted.groupBy("level", *names, "day", *_KPI).agg(
        F.count("neId").alias("elements"), F.sum("num").alias("num"), F.sum("den").alias("den")
    )
    value = kpi_value(F.col("unit"), F.col("num"), F.col("den")).alias("kpiValue")
    return sums.select("level", *names, "day", *_KPI, "elements", value)
