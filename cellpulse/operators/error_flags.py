"""Reconstruction-error rules of the autoencoder detectors.

They take any reconstruction (the rule must not depend on how it was made):

- point rule: squared error (z - r)^2 above a fixed threshold (0.05);
- sequence rule: mean absolute error of a sequence above the largest
  training-sequence error of its series; the flag belongs to the
  sequence's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.schemas import SERIES_KEY

POINT_THRESHOLD = 0.05


def flag_point_errors(
    df: DataFrame, z: str = "z", reconstruction: str = "reconstruction", threshold: float = POINT_THRESHOLD
) -> DataFrame:
    """Adds ``error`` = (z - r)^2 and ``anomaly`` = error > threshold; a NULL
    z gives NULL reconstruction and error, and anomaly false."""
    r = F.when(F.col(z).isNotNull(), F.col(reconstruction))
    error = F.pow(F.col(z) - r, 2)
    return (
        df.withColumn(reconstruction, r)
        .withColumn("error", error)
        .withColumn("anomaly", F.coalesce(F.col("error") > F.lit(threshold), F.lit(False)))
    )


def sequence_mae(z: str = "z", reconstruction: str = "reconstruction"):
    """Mean absolute error of two equally long arrays."""
    diffs = F.zip_with(F.col(z), F.col(reconstruction), lambda a, b: F.abs(a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x) / F.size(F.col(z))


def complete(z: str = "z"):
    """True when the sequence has no NULL element."""
    return ~F.exists(F.col(z), lambda x: x.isNull())


def flag_sequence_errors(
    sequences: DataFrame,
    key: Sequence[str] = tuple(SERIES_KEY),
    z: str = "z",
    reconstruction: str = "reconstruction",
) -> DataFrame:
    """One row per complete validation sequence of a series that has complete
    training sequences: mae, the series' largest training mae as threshold,
    and anomaly = mae > threshold."""
    key = list(key)
    scored = sequences.where(complete(z)).withColumn("mae", sequence_mae(z, reconstruction))
    # largest training error of the series, as a whole-series window (no join)
    largest = F.max(F.when(F.col("split") == "train", F.col("mae"))).over(Window.partitionBy(*key))
    val = scored.withColumn("threshold", largest).where(
        (F.col("split") == "validation") & F.col("threshold").isNotNull()
    )
    return val.select(
        *key,
        "first_position",
        "first_startTime",
        "mae",
        "threshold",
        (F.col("mae") > F.col("threshold")).alias("anomaly"),
    )
