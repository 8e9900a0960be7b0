"""Named queries: each applies one operator to a whole table of ``data_dir``
and returns one row for every document or page, with digests in place of long
results."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.session import fresh_path

from .contamination import find_contamination
from .hilbert import hilbert_shards, write_shards
from .pieces import decode_pieces, encode_pieces
from .quality import judge_quality
from .secret_tags import find_secrets, fit_tagger
from .sentence_spans import drop_repeated_sentences
from .simhash import near_duplicates
from .similar_sets import similar_documents
from .substrings import drop_repeated_substrings
from .url_rules import judge_urls
from .vector_codes import add_group_error, vector_codes
from .wavelet import read_documents, write_tokens

#: Crawl rules by host and start of path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values).cast("binary"), 256)


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without sentences of passages that an earlier one holds."""
    return drop_repeated_sentences(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: fingerprints of three-word shingles
    that differ in two bits at most."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES, "page_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents, written as wavelet matrices and read back."""
    path = fresh_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(_table(spark, data_dir, "documents"), path, tokenizer, end_token=1)
    return read_documents(spark, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(_table(spark, data_dir, "documents"))


def without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand
    earlier already."""
    found = drop_repeated_substrings(_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards along a Hilbert curve through language,
    source and size, and list what the files hold."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = (F.octet_length(data) + 8).cast("bigint")
    docs = _table(spark, data_dir, "documents").withColumn("size", size)
    dealt = hilbert_shards(docs, ["lang", "source", "size"], "doc_id", 24)
    path = fresh_path(spark, "shards")
    write_shards(dealt, path, rows_per_file=50_000)
    return spark.read.schema(dealt.schema).parquet(path).select(
        "doc_id",
        size.alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = find_secrets(docs, fit_tagger(docs))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(secrets: Column) -> Column:
        return F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        _sha256(listed(F.filter("secrets", lambda s: s["kind"] != "tagged"))).alias("base_sha256"),
        F.concat_ws(",", listed(F.col("secrets"))).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece numbers of every document, and whether they decode to the
    same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, model, carry={"text_hash": F.xxhash64("text")})
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        (F.xxhash64("text") == F.col("text_hash")).alias("exact"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors with eight parts and sixteen entries, their errors,
    and a digest of the codebooks."""
    rows = _table(spark, data_dir, "embeddings")
    coded, books = vector_codes(rows, "vec_id", "embedding", carry=("label",))
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return add_group_error(coded, "label").select(
        "vec_id",
        code.alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), shingle=5, percent=85)
