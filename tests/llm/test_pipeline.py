"""The stages in a row, over real tables and odd rows."""

import corpus_pipeline
from claimspark.llm.common import documents


def test_stages_keep_the_columns_and_most_good_documents(spark, corpus):
    docs = first = documents(spark, corpus)
    good = {r.doc_id for r in spark.read.parquet(f"{corpus}/labels.parquet").where("quality = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == first.columns
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before
        if name in ("language", "quality"):
            assert len(good & after) > 0.97 * len(good & before)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {r.doc_id for r in last.collect()} == after


def test_odd_documents_pass(spark, texts, no_texts, corpus):
    for docs in (texts, no_texts):
        docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, corpus).cache()
            docs.count()


def test_near_copies_lose_no_text_that_shares_an_id(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (3, "on its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted([(1, a), (1, b), (3, "on its own")])


def test_few_rejected_documents_move_no_text(spark, corpus):
    docs = documents(spark, corpus)
    # A table whose size Spark can't know before it is worked out.
    rejected = spark.createDataFrame(docs.select("doc_id").limit(3).collect(), "doc_id long")
    left = corpus_pipeline._without(docs, rejected)
    assert left.count() == docs.count() - 3
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
