"""Corpus jobs over a folder with the tables ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimspark.llm import (batched_bpe, bpe_counts, cotraining, language_crf, length_buckets, line_store,
                            outliers, piece_offsets, set_join, token_blocks)
from claimspark.llm.common import documents, tokenizer_file, whole_text

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 512


def page_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by text and metadata."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return cotraining.quality_scores(docs, cotraining.fit_quality(docs, labels))


def text_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that fail fixed rules or stand far outside their language and source."""
    return outliers.quality_rules(documents(spark, source_dir))


def packed_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and check them from there."""
    docs = documents(spark, source_dir)
    files = token_blocks.write_blocks(docs, tokenizer_file(BYTE_BPE), 2, token_blocks.new_folder(docs))
    return token_blocks.read_blocks(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one in four is never trained on."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_crf.fit_languages(docs.where(~held_out))
    return language_crf.text_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    text = whole_text()
    n_tokens = bpe_counts.token_count(text, tokenizer_file(BYTE_BPE))
    return documents(spark, source_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by 85% common four-word shingles."""
    return set_join.similar_components(documents(spark, source_dir), size=4, percent=85)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    docs = documents(spark, source_dir)
    store = line_store.insert(line_store.new_store(spark, line_store.line_count(docs)), docs)
    return line_store.without_repeated_lines(store, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token-budget batches of documents of like length."""
    return length_buckets.length_batches(token_counts(spark, source_dir), "n_tokens")


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document and the text that they decode to."""
    found = piece_offsets.encode_pieces(documents(spark, source_dir), tokenizer_file(PIECE_BPE))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text that they decode to."""
    found = batched_bpe.encode_and_decode(documents(spark, source_dir), tokenizer_file(BYTE_BPE))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
