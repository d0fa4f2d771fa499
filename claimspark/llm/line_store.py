"""Line deduplication that can be extended and undone.

A store keeps, for every line long enough to matter, which documents hold it
(``references``) and how many they are (``counts``).  Lines are dealt over
shards by hash, and a cuckoo filter per shard remembers the lines it has seen:
a line that the filter doesn't know is new and needs no lookup in the counts.
For the others the counts decide, as the filter may take a new line for known.
Documents can be inserted in batches and deleted again; the counts stay exact,
so what was a repeated line before a deletion may be an ordinary one after it.
"""

from __future__ import annotations

import random
import struct
from array import array
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from claimspark.llm.common import stored, whole_text

BLANKS = " \t\n\v\f\r"
LINES_PER_SHARD = 200_000


class CuckooFilter:
    """A set of 64-bit hashes that may answer yes for a few it doesn't hold.

    Each hash leaves a 16-bit fingerprint in one of two buckets of four.  A
    fingerprint that finds both full moves another one to its other bucket.
    When a table is full, the filter goes on in a new one of twice the size.

    Hashes that share a fingerprint and buckets in one table share them in all
    smaller ones too.  Looking in the largest first, ``remove`` may therefore
    take the fingerprint of another hash, but leaves one that stands for it.
    """

    SLOTS, MOVES = 4, 200

    def __init__(self, data: bytes = b""):
        self.tables: list[array] = []
        while data:
            end = 4 + 2 * struct.unpack_from("<I", data)[0]
            self.tables.append(array("H", data[4:end]))
            data = data[end:]

    def to_bytes(self) -> bytes:
        return b"".join(struct.pack("<I", len(t)) + t.tobytes() for t in self.tables)

    @staticmethod
    def _places(key: int, table: array) -> tuple[int, int, int]:
        mark, buckets = (key >> 48) or 1, len(table) // CuckooFilter.SLOTS
        first = key & (buckets - 1)
        return mark, first, first ^ (mark * 0x5BD1E995 & (buckets - 1))

    def _find(self, key: int) -> tuple[array, int] | None:
        for table in reversed(self.tables):
            mark, *buckets = self._places(key, table)
            for b in buckets:
                for slot in range(4 * b, 4 * b + 4):
                    if table[slot] == mark:
                        return table, slot
        return None

    def __contains__(self, key: int) -> bool:
        return self._find(key) is not None

    def add(self, key: int) -> None:
        if not (self.tables and self._put(key, self.tables[-1])):
            size = 2 * len(self.tables[-1]) if self.tables else 4096
            self.tables.append(array("H", bytes(2 * size)))
            self._put(key, self.tables[-1])

    def _put(self, key: int, table: array) -> bool:
        mark, b, other = self._places(key, table)
        moved = []
        for bucket in (b, other):
            for slot in range(4 * bucket, 4 * bucket + 4):
                if not table[slot]:
                    table[slot] = mark
                    return True
        b, pick = other, random.Random(key)
        for _ in range(self.MOVES):
            slot = 4 * b + pick.randrange(4)
            moved.append((slot, table[slot]))
            table[slot], mark = mark, table[slot]
            b ^= mark * 0x5BD1E995 & (len(table) // self.SLOTS - 1)
            for free in range(4 * b, 4 * b + 4):
                if not table[free]:
                    table[free] = mark
                    return True
        for slot, old in reversed(moved):
            table[slot] = old
        return False

    def remove(self, key: int) -> None:
        """Forget a hash that was added."""
        table, slot = self._find(key)
        table[slot] = 0


def line_key(line: str, least: int) -> bytes | None:
    """128-bit hash of the line without outer blanks and with A-Z lower-cased;
    None if fewer than ``least`` characters are left."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least else None


class LineStore(NamedTuple):
    """The tables of a store; every change returns a new store."""

    references: DataFrame  # key, doc
    counts: DataFrame      # key, n_docs
    filters: DataFrame     # shard, filter
    shards: int
    least: int             # characters that a line must have to count


def new_store(spark: SparkSession, lines: int = LINES_PER_SHARD, least: int = 40) -> LineStore:
    """An empty store for about ``lines`` different lines; it may hold more."""
    return LineStore(spark.createDataFrame([], "key binary, doc long"),
                     spark.createDataFrame([], "key binary, n_docs long"),
                     spark.createDataFrame([], "shard int, filter binary"),
                     lines // LINES_PER_SHARD + 1, least)


def line_count(df: DataFrame, text_col: str = "text") -> int:
    """Lines of all texts, an upper limit for the size of a store."""
    ends = F.length(whole_text(text_col)) - F.length(F.replace(whole_text(text_col), F.lit("\n")))
    return df.agg(F.coalesce(F.sum(ends + 1), F.lit(0))).first()[0]


def _filtered(store: LineStore, changes: DataFrame, all_new: bool = False) -> DataFrame:
    """Tell new keys from those that may be known and bring the filters up to date.

    ``changes`` has ``key``, ``change`` and ``gone`` (no document is left).
    Returns them with ``known``, and a row per shard that has its new filter.
    Keys that may be known are not added, unless ``all_new`` says that they are new.
    """
    def update(changed: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        known_lines = CuckooFilter(kept["filter"].iloc[0] if len(kept) else b"")
        shorts = [int.from_bytes(key[:8], "little") for key in changed["key"]]
        known = [short in known_lines for short in shorts]  # before any of them is added
        for short, gone, held in zip(shorts, changed["gone"], known):
            if gone:
                known_lines.remove(short)
            elif all_new or not held:
                known_lines.add(short)
        shard = int((changed if len(changed) else kept)["shard"].iloc[0])
        rows = changed[["shard", "key", "change"]].assign(known=known, filter=None)
        last = pd.DataFrame({"shard": [shard], "key": [None], "change": [None], "known": [None],
                             "filter": [known_lines.to_bytes()]})
        return pd.concat([rows.astype(object), last.astype(object)])

    shard = F.pmod(F.hash("key"), F.lit(store.shards)).alias("shard")
    return stored(
        changes.select("key", "change", "gone", shard).groupBy("shard")
        .cogroup(store.filters.groupBy("shard")).applyInPandas(
            update, "shard int, key binary, change long, known boolean, filter binary"), "changes")


def insert(store: LineStore, df: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> LineStore:
    """Add documents.  Ids that the store holds already are left as they are;
    rows with a null id or text add nothing."""
    least = store.least

    @pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({line_key(x, least) for x in text.split("\n")} - {None}))

    rows = df.select(F.col(id_col).alias("doc"), whole_text(text_col).alias("body")).where(
        "doc is not null")
    if not store.references.isEmpty():
        rows = rows.join(store.references.select("doc").distinct(), "doc", "left_anti")
    added = stored(rows.select("doc", F.explode(keys("body")).alias("key")).distinct(), "added")
    changes = added.groupBy("key").agg(F.count("*").alias("change")).withColumn("gone", F.lit(False))
    changes = _filtered(store, changes)
    fresh = changes.where("not known").select("key", F.col("change").alias("n_docs"))
    known = changes.where("known").select("key", "change")
    counts = store.counts.join(known, "key", "full").select(
        "key", (F.coalesce("n_docs", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("n_docs"),
        F.col("n_docs").isNull().alias("missed"))
    counts = stored(counts.unionByName(fresh.withColumn("missed", F.lit(False))), "counts")
    store = store._replace(references=store.references.unionByName(added),
                           counts=counts.select("key", "n_docs"),
                           filters=changes.where("filter is not null").select("shard", "filter"))
    missed = counts.where("missed").select("key", F.col("n_docs").alias("change"), F.lit(False).alias("gone"))
    if missed.isEmpty():
        return store
    changes = _filtered(store, missed, all_new=True)
    return store._replace(filters=changes.where("filter is not null").select("shard", "filter"))


def delete(store: LineStore, ids: DataFrame, id_col: str = "doc_id") -> LineStore:
    """Take documents out again; ids that the store doesn't hold are ignored."""
    ids = ids.select(F.col(id_col).alias("doc")).distinct()
    less = store.references.join(ids, "doc", "left_semi").groupBy("key").agg(
        (-F.count("*")).alias("change"))
    counts = stored(store.counts.join(less, "key", "left").select(
        "key", "change", (F.col("n_docs") + F.coalesce("change", F.lit(0))).alias("n_docs")),
        "counts")
    changes = _filtered(store, counts.where("n_docs = 0").select("key", "change", F.lit(True).alias("gone")))
    return store._replace(
        references=stored(store.references.join(ids, "doc", "left_anti"), "references"),
        counts=counts.where("n_docs > 0").select("key", "n_docs"),
        filters=changes.where("filter is not null").select("shard", "filter"))


def without_repeated_lines(store: LineStore, df: DataFrame, min_docs: int = 5,
                           id_col: str = "doc_id", text_col: str = "text",
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines that ``min_docs`` or more stored documents hold, but for the
    document of largest id among them, which keeps all of its copies.

    Returns ``id_col``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the
    other lines joined again, after the columns named in ``carry``.  A null or
    empty text is one empty line.  Rows
    with a null id lose nothing; rows of one id are treated alike.
    """
    least = store.least
    # Each key's last document is found while counting, and once written, the repeated
    # keys are known to be few: no line's documents need come together.
    last = stored(store.references.groupBy("key").agg(F.max("doc").alias("last")).join(
        store.counts.where(F.col("n_docs") >= min_docs).select("key"), "key"), "repeated")
    drops = (store.references.join(last, "key").where("doc <> last")
             .groupBy("doc").agg(F.collect_set("key").alias("drop")))

    @pandas_udf("n_lines long, n_dropped long, kept string")
    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            if drop is None:
                rows.append((text.count("\n") + 1, 0, text))
                continue
            gone, lines = {bytes(key) for key in drop}, text.split("\n")
            kept = [line for line in lines if line_key(line, least) not in gone]
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"])

    rows = df.select(F.col(id_col).alias("doc"), whole_text(text_col).alias("body"),
                     F.struct(F.lit(0), *carry).alias("carried"))
    return (rows.join(drops, "doc", "left").select("doc", "carried", clean("body", "drop").alias("x"))
            .select(F.col("doc").alias(id_col), *(F.col("carried")[c].alias(c) for c in carry), "x.*"))
