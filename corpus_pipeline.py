"""From raw documents to training tokens, in stages that each read the table
the one before has written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.contamination import find_contamination
from cellpulse.llm.pieces import encode_pieces
from cellpulse.llm.quality import judge_quality
from cellpulse.llm.secret_tags import fit_tagger, redact_secrets
from cellpulse.llm.simhash import near_duplicates
from cellpulse.llm.tables import quoted, stored, unused


def _columns(docs: DataFrame) -> list[str]:
    return [quoted(name) for name in docs.columns]


def _without(docs: DataFrame, judged: DataFrame, bad: str) -> DataFrame:
    """The documents but for those judged ``bad``. Rows without a doc_id can't
    be told apart and stay."""
    gone = judged.where(bad).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(_columns(docs))


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge_quality(docs), "NOT kept")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates. Rows are told apart
    by a number of their own, as different texts may share a doc_id."""
    row = unused(docs.columns, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered, key=row, shingle=3, radius=2)
    later = groups.where(F.col(row) != F.col("component_id")).select(row)
    return numbered.join(later, row, "left_anti").select(_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_contamination(docs, items), "contaminated")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write a mark in place of every secret; all documents stay."""
    return redact_secrets(docs, fit_tagger(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece numbers of every text as ``piece_ids``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    others = {c: F.col(quoted(c)) for c in docs.columns if c not in ("doc_id", "piece_ids")}
    return encode_pieces(docs, model, carry=others)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
