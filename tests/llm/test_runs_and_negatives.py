"""Periodic runs and hard negatives against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.llm.hard_negatives import hard_negatives
from claimspark.llm.word_runs import find_runs, periodic_runs


def plain_runs(words, least=24):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            begin = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - begin >= max(least, 3 * q):
                found.setdefault((begin, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_words(rnd):
    """Random words with repeated stretches of all lengths."""
    variety, words = rnd.choice([2, 3, 5, 50, 1000]), []
    for _ in range(rnd.randrange(1, 5)):
        root = [rnd.randrange(variety) for _ in range(rnd.randrange(1, rnd.choice([5, 20, 90])))]
        if rnd.random() < 0.3:
            root = root * rnd.randrange(1, 8) + [rnd.randrange(variety)]
        words += (root * 6)[:rnd.randrange(1, 6 * len(root) + 1)]
    return words[:900]


def test_all_runs_are_found():
    rnd, total = random.Random(3), 0
    for _ in range(600):
        words = made_up_words(rnd)
        expected = plain_runs(words)
        total += len(expected)
        assert [r for r in find_runs(np.array(words, np.int64)) if r.length >= 24] == expected
    assert total > 500


def test_runs_of_texts(spark, texts, no_texts):
    repeated = "start here " + "one two\u00a0three four\n" * 9 + "one end"
    more = spark.createDataFrame([(100, repeated), (None, " a\x0b" * 30)], "doc_id long, text string")
    rows = texts.select("doc_id", "text").unionByName(more)
    found = periodic_runs(texts.unionByName(more, allowMissingColumns=True)).collect()
    texts_of = [r.text for r in rows.collect()]
    assert len(found) == len(texts_of)
    by_id = {r.doc_id: r for r in found}
    for r in rows.collect():
        words = (r.text or "").encode().split()
        got = by_id[r.doc_id]
        assert got.n_words == len(words)
        runs = plain_runs(words) if len(words) < 5000 else []
        assert [tuple(x) for x in got.runs] == runs
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert got.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(x) for x in by_id[100].runs] == [(2, 28, 3)]
    assert by_id[None].collapsed == "a"
    assert periodic_runs(no_texts).count() == 0


def plain_negatives(rows, is_anchor):
    rows = [(i, y, [math.floor(256 * float(x)) for x in v]) for i, y, v in rows
            if i is not None and y is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, y, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            fit = [(-s, k) for s, k, z in scored if z != y and 30 * -p <= -100 * s <= 90 * -p]
            out += [(i, j, rank, k, -p, s) for rank, (s, k) in enumerate(fit[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("n_labels", [1, 3, 200])
def test_negatives(spark, n_labels):
    rnd = np.random.default_rng(n_labels)
    centres = rnd.normal(size=(6, 12))
    rows = []
    for i in range(900):
        v = centres[i % 6] + rnd.normal(size=12)
        v = (v / np.linalg.norm(v)).astype(np.float32).tolist()
        rows.append((i, int(rnd.integers(n_labels)), v))
    rows[7] = (7, None, rows[7][2])
    rows[10] = (10, 0, None)
    rows[20] = (20, 0, [None] + rows[20][2][1:])
    rows[30] = (30, 1, [float("nan")] + rows[30][2][1:])
    rows[40] = (40, 1, [0.0] * 12)
    rows[50] = (50, 0, [])
    for i in range(60, 90):  # many equal vectors
        rows[i] = (i, i % 2, rows[60][2])
    rows[91] = (91, 1, [-x for x in rows[60][2]])
    rows.append((None, 1, rows[0][2]))
    df = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:3]],
                               "vec_id long, label int, embedding array<float>, id int, task string")
    got = hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_negatives_of_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
