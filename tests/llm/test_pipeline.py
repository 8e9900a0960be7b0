"""The pipeline over a few made-up documents with odd rows among them."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

from .test_corpus import made_up_rows


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, kept string, size int, piece_ids int"
    odd = {"a.b": F.lit(1), "_text": F.lit("x"), "_key": F.lit(2), "text`": F.lit(3), "row": F.lit(4)}
    spark.createDataFrame(made_up_rows(), schema).withColumns(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in kept]
    assert all((r["a.b"], r["_text"], r["_key"], r["text`"], r["row"]) == (1, "x", 2, 3, 4) for r in kept)
    assert len(ids) == len(set(ids)) and 10 in ids and 46 not in ids and 47 not in ids
    assert all(r.piece_ids for r in kept)


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "one text of its own"), (1, "quite another thing to say"), (2, "one text of its own"), (None, "a third")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text in rows})
