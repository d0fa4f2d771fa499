"""Near copies and repeated lines against plain versions of the same rules."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.llm import line_store, set_join
from claimspark.llm.links import components


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, size, percent):
    """Compare all pairs."""
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, _shingles(text, size)) for i, text in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, top = sorted((find(i), find(j)))
                root[top] = low
    return {i: (len(s), find(i)) for i, s in sets}


def test_sets_that_link_share_an_index_entry():
    pick = np.random.default_rng(1)
    for percent in (80, 85, 95):
        for _ in range(700):
            a = np.unique(pick.integers(0, 2**63, int(np.exp(pick.uniform(0, 6.5))), dtype=np.uint64))
            gone = int(pick.integers(0, len(a) // 5 + 2))
            new = pick.integers(0, 2**63, int(pick.integers(0, gone + 1)), dtype=np.uint64)
            b = np.unique(np.concatenate([a[gone:], new]))
            both, every = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if both < every and 100 * both >= percent * every:
                assert np.intersect1d(set_join.index_keys(a, percent), set_join.index_keys(b, percent)).size


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, size, percent):
    pick = random.Random(size)
    word = lambda: f"w{pick.randrange(3000)}"
    rows = []
    for length in (3, 6, 9, 14, 25, 40, 70, 120, 300):
        text = [word() for _ in range(length)]
        for _ in range(9):
            copy = list(text)
            for _ in range(pick.randrange(1 + length // 25 + 1)):
                copy[pick.randrange(length)] = word()
            rows.append((len(rows) * 3, " ".join(copy)))
            if pick.random() < 0.3:
                text = copy  # chains of copies of copies
    found = set_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _components(rows, size, percent)


def test_parities_never_differ_more_than_their_sets(spark):
    pick = np.random.default_rng(3)
    rows = []
    for size in (3, 500, 515, 1020, 1030, 2060, 5000, 9000):
        a = np.unique(pick.integers(0, 2**63, size, dtype=np.uint64))
        for kept in (0, size // 3, size * 3 // 5, size - 1):
            new = np.unique(pick.integers(0, 2**63, size // 7, dtype=np.uint64))
            b = np.union1d(a[:kept], new)
            wide = [set_join._wide_parity(x).tolist() for x in (a, b)]
            rows.append((*wide, len(np.setxor1d(a, b)), len(a), len(b)))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, unlike int, n int, m int").select(
        "*", set_join._unlike("a", "b").alias("x"), set_join._unlike("b", "a").alias("y")).collect()
    assert all(r.x == r.y <= r.unlike for r in found)
    # Sets with little in common are told apart at any size.
    assert all(r.x > 0.12 * (r.n + r.m) for r in found if r.n > 600 and r.m > 0.55 * r.n and r.unlike > 0.5 * r.n)


def test_long_texts_of_unlike_lengths_are_grouped(spark):
    text = [f"w{i * i % 9973}" for i in range(2600)]
    rows = [(n, " ".join(text[n:n + length])) for n, length in enumerate((900, 1000, 1100, 1300, 1700, 2060, 2500))]
    found = set_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _components(rows, 5, 80)


def test_odd_texts_are_grouped(texts, no_texts):
    rows = {r.doc_id: r.text for r in texts.collect()}
    found = set_join.similar_components(texts, 4, 85).collect()
    assert len(found) == texts.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(list(rows.items()), 4, 85)
    assert set_join.similar_components(no_texts).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def _clean(rows, min_docs):
    holders, key = defaultdict(set), lambda line: line.strip(line_store.BLANKS).encode().lower()
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(line_store.BLANKS)) >= 40:
                holders[key(line)].add(doc)
    found = set()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(holders.get(key(x), ())) >= min_docs and doc < max(holders[key(x)]))]
        found.add((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def test_repeated_lines_go_and_come_back(spark, texts):
    rows = sorted({(r.doc_id, r.text) for r in texts.collect()}, key=lambda r: r[0])
    early, late = texts.where("doc_id < 15"), texts.where("doc_id >= 15")
    store = line_store.insert(line_store.insert(line_store.new_store(spark), early), late)
    found = {tuple(r) for r in line_store.without_repeated_lines(store, texts).collect()}
    assert found == _clean(rows, 5) and any(r[2] for r in found)
    assert line_store.insert(store, late).references.count() == store.references.count()
    less = line_store.delete(store, texts.where("doc_id >= 16"))
    left = [r for r in rows if r[0] < 16]
    found = {tuple(r) for r in line_store.without_repeated_lines(less, texts.where("doc_id < 16"), 3).collect()}
    assert found == _clean(left, 3)
    again = line_store.insert(less, texts)
    counts = lambda s: sorted((bytes(r.key), r.n_docs) for r in s.counts.collect())
    assert counts(again) == counts(store)


def _lines_alike_to_the_filter():
    """Two lines with one fingerprint in the same buckets of a new filter."""
    seen = {}
    for i in range(10**6):
        line = f"Line number {i} is long enough to be counted."
        key = int.from_bytes(line_store.line_key(line, 40)[:8], "little")
        other = seen.setdefault((key >> 48, key % 1024), line)
        if other != line:
            return other, line


@pytest.mark.parametrize("batches", [[(1, 2)], [(1,), (2,)]])
def test_lines_alike_to_the_filter_are_counted_apart(spark, batches):
    a, b = _lines_alike_to_the_filter()
    docs = spark.createDataFrame([(1, a), (2, b), (3, b)], "doc_id long, text string")
    some = lambda *ids: docs.where(F.col("doc_id").isin(*ids))
    counts = lambda s: sorted((bytes(r.key), r.n_docs) for r in s.counts.collect())
    store = line_store.new_store(spark, 1000)
    for ids in batches:
        store = line_store.insert(store, some(*ids))
    left = line_store.insert(line_store.delete(store, some(1)), some(3))
    assert counts(left) == [(line_store.line_key(b, 40), 2)]
    assert counts(line_store.delete(left, docs)) == counts(line_store.delete(store, docs)) == []


def test_an_empty_store_drops_nothing(spark, texts, no_texts):
    store = line_store.insert(line_store.new_store(spark), no_texts)
    assert line_store.without_repeated_lines(store, texts).where("n_dropped > 0").count() == 0


def test_cuckoo_filter_grows_and_forgets():
    pick = random.Random(3)
    keys = [pick.getrandbits(64) for _ in range(20_000)]
    known = line_store.CuckooFilter()
    for key in keys:
        known.add(key)
    known = line_store.CuckooFilter(known.to_bytes())
    assert all(key in known for key in keys)
    assert sum(pick.getrandbits(64) in known for _ in range(20_000)) < 60
    for key in keys[:10_000]:
        known.remove(key)
    assert all(key in known for key in keys[10_000:])
    assert sum(key in known for key in keys[:10_000]) < 60


def test_a_grown_filter_forgets_no_other_hash():
    pick = random.Random(5)
    keys = list({pick.randrange(1, 40) << 48 | pick.getrandbits(15) for _ in range(20_000)})
    known = line_store.CuckooFilter()
    for key in keys:
        known.add(key)
    assert len(known.tables) > 1
    pick.shuffle(keys)
    while keys:
        known.remove(keys.pop())
        assert len(keys) % 500 or all(key in known for key in keys)
    assert not any(map(any, known.tables))


def test_different_texts_of_one_id_keep_their_own_links(spark):
    words = [f"w{i}" for i in range(60)]
    first, second = " ".join(words[:30]), " ".join(words[30:])
    rows = [(5, first), (5, second), (7, first + " end"), (8, second + " end"), (9, "something else entirely")]
    found = set_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]
