"""Dimension loads, history CSV reading and the model store."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cellpulse.plans import load_jobs
from cellpulse.schemas import CATALOG, INVENTORY
from cellpulse.sources.dimensions import DimensionKeyError, ParquetStore, load_catalog, read_dimension
from cellpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_dimensions_read_back_unchanged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for query, table, schema in [
        (load_jobs.catalog_dimension, "kpi_catalog", CATALOG),
        (load_jobs.inventory_dimension, "element_inventory", INVENTORY),
    ]:
        back = query(spark, data_dir)
        assert back.schema == schema
        src = read_table(spark, data_dir, table).select(*schema.fieldNames())
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


@pytest.mark.parametrize("bad", [None, 1])
def test_bad_key_fails_and_writes_nothing(spark, tmp_path, bad):
    rows = [Row(kpiId=1, kpiName="A", counterNum="x", counterDen="", category="c", vendor="V", unit="simple", enabled=True),
            Row(kpiId=bad, kpiName="B", counterNum="y", counterDen=None, category="c", vendor="V", unit="rate", enabled=None)]
    store = ParquetStore(str(tmp_path / "catalog"))
    with pytest.raises(DimensionKeyError, match="kpiId"):
        load_catalog(spark.createDataFrame(rows, CATALOG), store)
    assert not (tmp_path / "catalog").exists()


def test_model_store_roundtrip(spark, sf_small):
    back = load_jobs.model_store_roundtrip(spark, sf_small)
    again = load_jobs.iforest_models(spark, sf_small)
    assert back.select(*again.columns).exceptAll(again).count() == 0
    assert back.count() == again.count() > 0


def test_read_dimension_restores_spelling(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "inv"))
    df = spark.createDataFrame([Row(neId="A", neName="Ñame", neManufacturer=None, neModel=None, operativeState=None,
                                    comunityName=None, provinceName=None, cityName="PEÑAFUERTE ", postalCode="01234",
                                    locationId="L", latitude=0.1, longitude=None)], INVENTORY)
    from cellpulse.sources.dimensions import load_inventory
    load_inventory(df, store)
    assert spark.read.parquet(f"{store.path}/data").columns[1] == "nename"
    assert read_dimension(spark, store, INVENTORY).collect() == df.collect()
