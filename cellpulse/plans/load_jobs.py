"""Dimension loads and the model-store round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.plans.detector_queries import iforest_models
from cellpulse.schemas import CATALOG, INVENTORY
from cellpulse.session import fresh_path
from cellpulse.sources.dimensions import ParquetStore, load_catalog, load_inventory, read_dimension
from cellpulse.sources.models import load_models, save_models
from cellpulse.sources.tables import read_table


def catalog_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the KPI catalog into a keyed table and read it back."""
    store = ParquetStore(fresh_path(spark, "kpi_catalog"))
    load_catalog(read_table(spark, data_dir, "kpi_catalog"), store)
    return read_dimension(spark, store, CATALOG)


def inventory_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site inventory into a keyed table and read it back."""
    store = ParquetStore(fresh_path(spark, "element_inventory"))
    load_inventory(read_table(spark, data_dir, "element_inventory"), store)
    return read_dimension(spark, store, INVENTORY)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the isolation-forest models, then reload the saved table
    in a fresh read, as a separate scoring job does."""
    models = iforest_models(spark, data_dir)
    path = fresh_path(spark, "model_store")
    save_models(models, path)
    return load_models(spark, path)
