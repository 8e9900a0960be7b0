"""How much text the piece encoder takes at once."""

from __future__ import annotations

import os

from cellpulse.llm import pieces
from cellpulse.llm.tables import by_size


def test_texts_are_encoded_a_megabyte_at_a_time(spark, monkeypatch):
    # a worker holds all words and pieces of a batch at once
    def bounded(batches, column, max_bytes):
        assert max_bytes <= 1 << 20
        return by_size(batches, column, max_bytes)

    monkeypatch.setattr(pieces, "by_size", bounded)
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.encode_pieces(docs, model).count() == 1
