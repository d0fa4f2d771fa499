"""Exact Jaccard self-join of word-shingle sets by universe partition.

Two sets of sizes r and s that reach the similarity t differ in at most
H = (1 - t) / (1 + t) * (r + s) shingles.  If all shingles are dealt by hash
over segments, H differences can't touch H + 1 segments, so one segment is
equal in both sets.  A segment that is also indexed with each of its shingles
left out counts twice, because it takes two differences to hide it.

Sets are handled by size band, with one more band around every boundary for the
pairs that straddle it.  For each band a cost estimate chooses how many segments
there are and how many of them are indexed with deletions: small sets use a few
large segments with deletions, large sets many plain ones.  Segments of fewer
than two shingles match too much and are skipped; a set that needs them to
reach H + 1, with H for the largest partner it can have, is matched over its
skipped segments with other such sets only.

Candidates are compared exactly.  Large groups of near copies are first linked
through one member per segment, so that only members which are still apart are
compared with each other.
"""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from claimspark.llm.common import stored, whole_text
from claimspark.llm.links import components

SKIPPED = 1  # segments of at most so many shingles aren't indexed
BAND_RATIO = 1.5  # largest to smallest set of a band
SPARE = 2  # standard deviations of skipped segments that a band allows for
HUB_TURNS = 3
PARITY_WORDS = 8
BROADCAST_IDS = 2_000_000  # some 16 bytes each


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    With fewer words the whole sequence is one shingle; without words, none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    total = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(ids) - size + 1 + i])
    return np.unique(total)


class Sizes(NamedTuple):
    """Set sizes from low to high.  Sets of ``edge`` and more look for smaller ones only."""

    low: int
    high: int
    edge: int

    def differences(self, size: int, percent: int) -> int:
        """In how many shingles a set may differ from any that it links with here."""
        partner = min(size * 100 // percent, self.high if size < self.edge else self.edge - 1)
        return (100 - percent) * (size + partner) // (100 + percent)


class Band(NamedTuple):
    """A range of sizes, and how its sets are cut."""

    number: int
    sizes: Sizes
    segments: int
    deletions: int  # so many of the segments are indexed with deletions


def _layout(sizes: Sizes, percent: int) -> tuple[int, int]:
    """Segments and those with deletions: fewest index entries that suffice."""
    typical = {sizes.low, (sizes.low + sizes.high) // 2, sizes.high}
    needs = {size: sizes.differences(size, percent) + 1 for size in typical}
    most = max(needs.values())
    best = (math.inf, 0, 0)
    for segments in sorted({math.ceil(most * share / 50) for share in range(25, 101)}):
        for deletions in {0, segments // 8, segments // 4, segments // 2, segments}:
            if segments + deletions < max(most, sizes.differences(sizes.edge - 1, percent) + 1):
                continue
            cost = 0.0
            for size, need in needs.items():
                mean = size / segments
                chance = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(SKIPPED + 2)]
                skipped, single = sum(chance[:-1]), chance[-1]
                worth = segments * (1 - skipped) + deletions * (1 - skipped - single)
                short = max(0.0, need + SPARE * math.sqrt(segments * skipped + 0.01) - worth)
                cost += segments + deletions * mean + size * short
            best = min(best, (cost, segments, deletions))
    return best[1], best[2]


@lru_cache(maxsize=4)
def bands(percent: int) -> list[Band]:
    """Bands of sizes up to 2**31 for a similarity of ``percent`` / 100."""
    def band(sizes: Sizes) -> None:
        if sizes.differences(sizes.edge - 1, percent):  # else only equal sets can link
            found.append(Band(len(found), sizes, *_layout(sizes, percent)))

    found: list[Band] = []
    low = 1
    while low < 2**31:
        high = max(low + 1, int(low * BAND_RATIO))
        band(Sizes(low, high - 1, high))
        reach = (high - 1) * 100 // percent
        if reach >= high:
            band(Sizes(-(-high * percent // 100), reach, high))
        low = high
    return found


def index_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set; sets that link share at least one."""
    keys = [np.zeros(0, np.uint64)]
    for b in bands(percent):
        if b.sizes.low > len(items):
            break
        differences = b.sizes.differences(len(items), percent)
        if len(items) > b.sizes.high or not differences:
            continue
        spot = (_mix(items + np.uint64(b.number)) >> np.uint64(32)) * np.uint64(b.segments)
        segment = (spot >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        own, segment = items[order], segment[order]
        size = np.bincount(segment, minlength=b.segments)
        total = np.concatenate([[np.uint64(0)], np.cumsum(own, dtype=np.uint64)])
        ends = np.cumsum(size)
        content = total[ends] - total[ends - size]
        salt = _mix(np.arange(b.segments, dtype=np.uint64) + np.uint64(b.number << 32))
        inside = segment < b.deletions
        less = content[segment[inside]] - own[inside]
        less_salt, less_size = salt[segment[inside]], size[segment[inside]] - 1
        keys += [_mix(content + salt)[size > SKIPPED], _mix(less + less_salt)[less_size > SKIPPED]]
        worth = (size > SKIPPED).sum() + (size[:b.deletions] > SKIPPED + 1).sum()
        if worth <= differences:
            apart = np.uint64(0x5851F42D4C957F2D)  # seen by other such sets only
            keys += [_mix(content + salt + apart)[size <= SKIPPED],
                     _mix(less + less_salt + apart)[less_size <= SKIPPED]]
    return np.unique(np.concatenate(keys))


def _parity(items: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Bits that tell whether an odd number of shingles fell on them.

    Two sets differ in at least as many shingles as their parities in bits.
    """
    bits = np.bincount((items & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _wide_parity(items: np.ndarray) -> np.ndarray:
    """The parity over at least as many bits as there are shingles, a power of two.

    Short parities say nothing about large sets: half of their bits differ anyway.
    """
    return _parity(items, max(PARITY_WORDS, (1 << max(0, len(items) - 1).bit_length()) // 64))


def _reaches(both: Column, sizes: Column, percent: int) -> Column:
    return 100 * both >= percent * (sizes - both)


def _class(items: np.ndarray) -> int | None:
    """Equal for equal sets; None for an empty one."""
    if not len(items):
        return None
    return int(_mix(_mix(items).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def shingle_classes(texts: DataFrame, size: int) -> DataFrame:
    """Per row of (id, body): ``id``, ``n_shingles``, the ``class`` of its set and
    the set's parities, ``parity`` and ``wide``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["body"]:
                items = shingles(text, size)
                found.append((len(items), _class(items), _parity(items), _wide_parity(items)))
            n, classes, parity, wide = zip(*found) if found else ((), (), (), ())
            yield pd.DataFrame({"id": batch["id"].array, "n_shingles": n, "class": pd.array(classes, "Int64"),
                                "parity": parity, "wide": wide})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(scan, f"id {kind}, n_shingles long, class long, parity array<long>, wide array<long>")


def index_entries(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows (class, key) of the index.

    They take several times the room of the texts, so they go straight into the
    shuffle that brings equal keys together and are never written as a table.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                sets = [shingles(text, size) for text in batch["body"].iloc[at:at + 512]]
                sets = [items for items in sets if len(items)]
                keys = [index_keys(items, percent).view(np.int64) for items in sets]
                if keys:
                    classes = np.array([_class(items) for items in sets], np.int64)
                    yield pd.DataFrame({"class": np.repeat(classes, [len(k) for k in keys]),
                                        "key": np.concatenate(keys)})

    return texts.select("body").mapInPandas(scan, "class long, key long")


class Classes(NamedTuple):
    """Different shingle sets, and the texts that they come from."""

    texts: DataFrame    # id, body
    members: DataFrame  # class, id (the least one), n, parity, wide
    size: int
    percent: int

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) without those that sizes or parities rule out."""
        a, b = (self.members.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"),
                                    F.col("wide").alias(f"wide_{c}")) for c in "ab")
        both = pairs.join(a, "a").join(b, "b")
        return both.where(_fits(F.col("n_a"), F.col("n_b"), _unlike("wide_a", "wide_b"), self.percent)).select("a", "b")

    def sets(self, wanted: DataFrame, name: str) -> DataFrame:
        """The whole shingle sets of the classes in ``wanted``."""
        size = self.size

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    found = [shingles(text, size) for text in batch["body"].iloc[at:at + 512]]
                    yield pd.DataFrame({"class": pd.array(list(map(_class, found)), "Int64"),
                                        "items": [s.view(np.int64) for s in found]})

        ids = stored(self.members.join(wanted, "class", "left_semi").select("id").distinct(), f"{name}_ids")
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)  # or else all texts would be shuffled for a few of them
        # Texts that share an id are all read; each finds its own class.
        rows = self.texts.join(ids, "id", "left_semi").select("body")
        return rows.mapInPandas(scan, "class long, items array<long>").join(
            wanted, "class", "left_semi").dropDuplicates(["class"])

    def verified(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs (a, b) whose sets reach the similarity.

        Whole sets are made only for classes of pairs that pass the cheap test.
        """
        pairs = stored(self.alike(pairs), f"{name}_alike")
        sets = stored(self.sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), name), f"{name}_sets")
        a, b = (sets.select(F.col("class").alias(c), F.col("items").alias(x)) for c, x in ("ax", "by"))
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(a, "a").join(b, "b").where(
            _reaches(both, F.size("x") + F.size("y"), self.percent)).select("a", "b")


def _fits(n_a: Column, n_b: Column, unlike: Column, percent: int) -> Column:
    """Whether sizes and ``unlike`` bits of the parities leave room for the similarity."""
    return _reaches(F.least(n_a, n_b), n_a + n_b, percent) & (
        (100 + percent) * unlike <= (100 - percent) * (n_a + n_b))


def _unlike_short(a: str, b: str) -> Column:
    """In how many bits two parities of ``PARITY_WORDS`` differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _unlike(a: str, b: str) -> Column:
    """In how many bits two wide parities differ, the longer one folded to half.

    If one is longer than twice the other, they aren't compared: 0.
    """
    def folded(x: Column, length: Column) -> Column:
        halves = F.zip_with(F.slice(x, 1, length), F.slice(x, length + 1, length), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) == 2 * length, halves).otherwise(x)

    x, y = F.col(a), F.col(b)
    bits = F.zip_with(folded(x, F.size(y)), folded(y, F.size(x)), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def class_links(shared: DataFrame, classes: Classes) -> DataFrame:
    """Links (a, b) that connect the same classes as all similar pairs do.

    ``shared`` has a row (key, class) for every index entry that classes share.
    A class carries the least label that it is known to be connected with.
    """
    rows = shared.withColumn("label", F.col("class"))
    found = []
    key = Window.partitionBy("key")
    for turn in range(HUB_TURNS):
        apart = rows.where("label is not null").withColumns({
            "hub": F.min_by(F.struct("class", "label"), F.xxhash64("class", F.lit(turn))).over(key)})
        pairs = apart.where("label <> hub.label").select(*_ordered("class", "hub.class"))
        links = stored(classes.verified(pairs.distinct(), f"hub_{turn}"), f"hub_links_{turn}")
        found.append(links)
        roots = components(reduce(DataFrame.unionByName, found))
        rows = stored(shared.join(roots.withColumnRenamed("node", "class"), "class", "left")
                      .select("key", "class", F.coalesce("root", "class").alias("label")),
                      f"labels_{turn}")
    apart = (rows.withColumns({"low": F.min("label").over(key), "top": F.max("label").over(key)})
             .where("low < top").select("key", "class", "label")
             .join(classes.members.select("class", "n", "parity"), "class"))
    apart = stored(apart, "apart")
    a, b = apart.alias("a"), apart.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.class") < F.col("b.class"))
                   & (F.col("a.label") != F.col("b.label"))
                   & _fits(F.col("a.n"), F.col("b.n"), _unlike_short("a.parity", "b.parity"), classes.percent))
    pairs = pairs.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    found.append(classes.verified(pairs, "last"))
    return reduce(DataFrame.unionByName, found)


def similar_components(df: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more.

    Returns per row ``id_col``, ``n_shingles`` (distinct runs of ``size`` words)
    and ``component_id``, the least id that the row reaches over links, itself
    included.  Null, empty and wordless texts have no shingles and link with
    nothing.  Rows with one id are taken each; a null id stays null unless the
    row is linked.  Equal 64-bit hashes are taken for equal words and sets.
    """
    texts = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("body"))
    rows = stored(shingle_classes(texts, size), "classes")
    entries = index_entries(texts, size, percent)
    key = Window.partitionBy("key")
    shared = stored(
        entries.withColumns({"low": F.min("class").over(key), "top": F.max("class").over(key)})
        .where("low < top").select("key", "class").distinct(), "shared")
    members = rows.where("class is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("parity").alias("parity"),
        F.any_value("wide").alias("wide"))
    wanted = stored(members.join(shared.select("class").distinct(), "class", "left_semi"), "members")
    roots = components(class_links(shared, Classes(texts, wanted, size, percent)))
    whole = members.select("class", "id").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    # Aggregated before it is joined back, so a large group is no large task.
    groups = whole.groupBy("root").agg(F.min("id").alias("component_id"))
    least = whole.join(groups, "root").select("class", "component_id")
    return rows.join(least, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
