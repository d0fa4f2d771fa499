"""Language labels, page quality, text outliers and paragraph sketches."""

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimspark.llm import cotraining, language_crf, outliers, paragraph_sketch as ps, queries


def test_forward_backward_equals_all_paths():
    pick, k = np.random.default_rng(0), 3
    lengths, moves = np.array([1, 4, 3]), np.exp(pick.normal(size=(k, k)))
    fit = np.exp(pick.normal(size=(lengths.sum(), k)))
    found, start = language_crf.forward_backward(fit, moves, lengths), 0
    for n in lengths.tolist():
        sums = np.zeros((n, k))
        for path in itertools.product(range(k), repeat=n):
            weight = np.prod([fit[start + i, c] for i, c in enumerate(path)])
            sums[range(n), path] += weight * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        assert np.allclose(found[start:start + n], sums / sums.sum(axis=1, keepdims=True))
        start += n


def test_mixed_text_is_labelled_word_by_word():
    # Made-up words of two made-up languages.
    pick = random.Random(0)
    word = lambda parts: "".join(pick.choice(parts) for _ in range(3))
    a, b = lambda: word(["ka", "to", "mi", "ra"]), lambda: word(["sch", "ung", "ster", "elb"])
    model = language_crf.train([" ".join(f() for _ in range(80)) for f in (a, b) * 12], ["aa", "bb"] * 12)
    mixed = [a() for _ in range(12)] + [b() for _ in range(12)] + [a() for _ in range(12)]
    (place, chance), = language_crf.Labeller(model).label(["", " ".join(mixed)])
    assert place == 1
    assert [model.languages[i] for i in chance.argmax(axis=1)] == ["aa"] * 12 + ["bb"] * 12 + ["aa"] * 12


def test_held_out_languages_are_found(spark, corpus):
    truth = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, corpus).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_texts_get_a_language(texts, no_texts):
    model = language_crf.fit_languages(texts)
    rows = language_crf.text_languages(texts, model).collect()
    words = {r.doc_id: re.search(r"[^\W\d_]", r.text or "") for r in texts.collect()}
    assert len(rows) == texts.count()
    assert all((r.lang_pred == "und") == (not words[r.doc_id]) and 0 <= r.score <= 1 for r in rows)
    untaught = language_crf.text_languages(texts, language_crf.fit_languages(no_texts))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}
    assert language_crf.text_languages(no_texts, model).count() == 0


def test_quality_is_learned_from_both_views(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    odd = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = cotraining.fit_quality(docs, labels.where(odd))
    rows = cotraining.quality_scores(docs, model).join(labels.where(~odd), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.35


def _two_views(pick, n, signs):
    """Made-up labels and two views of which each tells them by the given strength."""
    y = (pick.random(n) < 0.6).astype(float)
    return y, [np.column_stack([pick.normal(size=n) + sign * (2 * y - 1), np.ones(n)]) for sign in signs]


def test_views_that_know_something_teach_each_other():
    pick = np.random.default_rng(5)
    y, x = _two_views(pick, 400, (1.5, 1.5))
    truth, pool = _two_views(pick, 4000, (1.5, 1.5))
    model = cotraining.cotrain(x, y, pool)
    assert min(model.passed_on) > 300
    text, page, both = ((model.score(*pool)[:, i] >= 0.5) == truth for i in range(3))
    assert both.mean() > max(text.mean(), page.mean()) > 0.9


def test_a_view_that_knows_nothing_teaches_nothing():
    pick = np.random.default_rng(6)
    y, x = _two_views(pick, 400, (1.5, 0))
    truth, pool = _two_views(pick, 4000, (1.5, 0))
    model = cotraining.cotrain(x, y, pool)
    assert model.passed_on[0] > 300 and model.passed_on[1] == 0
    assert ((model.score(*pool)[:, 2] >= 0.5) == truth).mean() > 0.9


def test_odd_pages_are_scored(spark, texts, no_texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (13, None), (999, 1)],
                                   "doc_id long, quality int")
    model = cotraining.fit_quality(texts, labels)
    rows = cotraining.quality_scores(texts, model).collect()
    assert len(rows) == texts.count() and all(0 <= r.score <= 1 for r in rows)
    untaught = cotraining.fit_quality(texts, labels.where("quality = 1"))
    assert cotraining.quality_scores(texts, untaught).where("not kept").count() == 0
    assert cotraining.quality_scores(no_texts, model).count() == 0


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    again = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_statistics_equal_their_definition(texts):
    pick = random.Random(1)
    more = [" ".join(pick.choice("abc") for _ in range(n)) for n in range(40)] + ["a #b\n\n \na #b\nc|", "é é é é é"]
    for text in [*(r.text or "" for r in texts.collect()), *more]:
        assert outliers.statistics_of(text)[:5] == _statistics(text)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    pick = random.Random(2)
    text = lambda low, high: " ".join("x" * pick.randint(low, high) + str(pick.randrange(10**3)) for _ in range(120))
    rows = [(i, text(2, 9), "en", "web") for i in range(300)]
    rows += [(1000 + i, text(60, 90), "en", "web") for i in range(60)]
    rows += [(2000, "too short", "en", "web"), (2001, "again and " * 60, "en", "web"), (2002, text(60, 90), "de", None)]
    found = outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i in range(300)) and not any(kept[1000 + i] for i in range(60))
    assert not kept[2000] and not kept[2001] and not kept[2002]  # the last is alone in its language


def _least_spread(x, starts, pick):
    """Squared distances by the nearer half of least determinant, over many starts."""
    floor, best = np.diag(np.square(outliers.SPREAD)), (np.inf, None)
    for start in x[pick.permutation(len(x))[:starts]]:
        centre, spread = start, floor
        for _ in range(50):
            off = x - centre
            away = np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
            half = x[np.argsort(away, kind="stable")[:(len(x) + 1) // 2]]
            centre, spread = half.mean(axis=0), np.cov(half.T, bias=True) + floor
        if np.linalg.det(spread) < best[0]:
            off = x - centre
            best = np.linalg.det(spread), np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
    return best[1]


def test_estimate_has_the_least_determinant(spark):
    pick = np.random.default_rng(7)
    # The nearer half is a tight group; the medians lie between it and a wide one.
    x = np.concatenate([pick.normal(0, 0.1, (66, 4)), pick.normal(4, 1.5, (65, 4))])
    rows = spark.createDataFrame([(["en"], *map(float, row)) for row in x],
                                 "scope array<string>, " + ", ".join(f"{v} double" for v in outliers.VECTOR))
    found = outliers.robust_estimates(rows).first()
    off = x - np.array(found.centre)
    away = np.einsum("ij,jk,ik->i", off, np.array(found.inverse).reshape(4, 4), off)
    assert np.allclose(away, _least_spread(x, 60, pick), rtol=1e-6)


def test_distance_rejects_bad_documents_and_keeps_good_ones(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")  # under 50 for each language and source
    labels = spark.read.parquet(f"{corpus}/labels.parquet")  # the method never sees them
    rows = outliers.quality_rules(docs).where("not base_failed").join(labels, "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert len(bad) > 20 and np.mean(good) > 0.97 and np.mean(bad) < 0.05


def test_small_groups_are_compared_with_their_language_then_with_all(spark):
    pick = random.Random(3)
    text = lambda size: " ".join("x" * (size + pick.randint(0, 4)) + str(pick.randrange(10**3)) for _ in range(120))
    rows = [(i, text(2), "en", f"site{i % 20}") for i in range(200)]
    rows += [(1000 + i, text(30), "de", f"site{i % 20}") for i in range(60)]
    rows += [(2000, text(30), "en", "site1"), (2001, text(2), "de", "site1"),
             (2002, text(2), "fr", "site1"), (2003, text(90), "fr", None)]
    schema = "doc_id long, text string, lang string, source string"
    found = outliers.quality_rules(spark.createDataFrame(rows, schema)).collect()
    assert {r.doc_id for r in found if not r.kept} == {2000, 2001, 2003}
    assert all(r.distance is not None for r in found)
    few = outliers.quality_rules(spark.createDataFrame(rows[-4:], schema)).collect()
    assert len(few) == 4 and all(r.kept and r.distance is None for r in few)


def test_odd_texts_are_judged(texts, no_texts):
    rows = outliers.quality_rules(texts).collect()
    assert len(rows) == texts.count() and all(r.kept is not None for r in rows)
    assert outliers.quality_rules(no_texts).count() == 0


def test_sketches_recover_the_differing_paragraphs(spark):
    pick = random.Random(4)
    rows = []
    for i, n in enumerate([0, 1, 2, 5, 10, 20, 40, 100, 1000]):
        for changed in {0, 1, n // 2, n}:
            lines = [f"line {pick.random()}" for _ in range(n)]
            other = lines[changed:] + [f"new {pick.random()}" for _ in range(changed // 2)]
            rows.append((len(rows), "\n".join(lines), "\n".join(other)))
    rows += [(len(rows), None, ""), (len(rows) + 1, "a\na\nb", "b\na")]
    pairs = spark.createDataFrame(rows, "doc_id long, a string, b string").select(
        "doc_id", ps.paragraph_digests(F.col("a")).alias("a"), ps.paragraph_digests(F.col("b")).alias("b"))
    found = {r.doc_id: r.n_differing for r in ps.differing_paragraphs(pairs, ["doc_id"], "a", "b").collect()}
    lines = lambda text: set((text or "").split("\n"))
    assert found == {i: len(lines(a) ^ lines(b)) for i, a, b in rows}


def test_peeling_names_the_digests_or_fails(spark):
    row = spark.range(1).select(F.expr("transform(sequence(1, 200), i -> xxhash64(i))").alias("d")).select(
        F.array_sort(ps.peel(ps.subtract(ps.sketch(F.slice("d", 1, 60)), ps.sketch(F.slice("d", 6, 60))))).alias("few"),
        F.array_sort(F.concat(F.slice("d", 1, 5), F.slice("d", 61, 5))).alias("wanted"),
        ps.peel(ps.sketch(F.col("d"))).alias("many")).first()
    assert row.few == row.wanted and row.many is None


def test_fractions_and_numerals_are_no_letters():
    assert language_crf.WORD.findall("½ ² Ⅷ 12_ naïve Wörter") == ["naïve", "Wörter"]
