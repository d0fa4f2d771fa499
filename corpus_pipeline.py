"""From raw documents to padded batches for language-model training.

Each stage takes all documents that the stage before it kept and a folder with
the table ``labels``.  All but the last return the columns of ``documents``.
Documents are told apart by ``doc_id``; those without one are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimspark.llm import bpe_counts, cotraining, language_crf, length_buckets, line_store, set_join
from claimspark.llm.common import documents, stored, tokenizer_file

LEAST_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Written first, so that their size is known: few ids are broadcast and no text is shuffled.
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a language that fits half of the words."""
    found = language_crf.text_languages(docs, language_crf.fit_languages(docs))
    unclear = (F.col("lang_pred") == language_crf.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    return _without(docs, found.where(unclear))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = cotraining.fit_quality(docs, labels)
    return _without(docs, cotraining.quality_scores(docs, model).where("not kept"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep long lines that five or more documents share in one of them only.

    Null texts become empty.
    """
    store = line_store.insert(line_store.new_store(spark, line_store.line_count(docs)), docs)
    rest = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = line_store.without_repeated_lines(store, docs, carry=rest)
    return found.withColumns({"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}).select(
        docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id of every group of near copies.

    Of rows that share an id, only exact repeats go: their different texts can't be
    told apart by it.
    """
    groups = set_join.similar_components(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    twice = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    return _without(docs, copies.unionByName(twice)).unionByName(
        docs.join(twice, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def padded_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents over batches of like token counts."""
    n_tokens = bpe_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return length_buckets.length_batches(docs.select("doc_id", n_tokens.alias("length")), "length")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", distinct_lines),
    ("near copies", one_of_each_group),
    ("packing", padded_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
