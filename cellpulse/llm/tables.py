"""Intermediate tables in the cluster's shared folder, and Arrow batches of
bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellpulse.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """The column's name as Spark reads it, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def unused(names: list[str], stem: str) -> str:
    """A column name that none of ``names`` equals: it is longer than they are."""
    return stem + "_" * max(map(len, names), default=0)


def numbered_columns(df: DataFrame) -> DataFrame:
    """The same columns under the names c0, c1 and so on."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text in
    ``column``; a single longer text is a batch of its own."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch[column]).to_pylist()):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
