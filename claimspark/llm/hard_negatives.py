"""Hard negatives by threshold joins over norm-bounded inverted indexes.

For every anchor and each of its best rows of the same label (its positives), the
wanted negatives are the best rows of other labels whose score lies in a window
below the positive's.  Scores are inner products of vectors rounded to integers.

A join starts at a high threshold.  The index lists, per block of dimensions, the
rows that have values there.  A row is left out of its leading blocks as long as
their norm is too small to reach the threshold with any anchor.  Partial scores are
added up from the last block on, and a pair ends as soon as the norms of what is
left can't lift it to the threshold.  Anchors whose windows aren't full then go on
with a lower threshold, down to the window's own lower end, so results are exact.

Rows and anchors are dealt over blocks of bounded size, and a task compares one
block of each.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from claimspark.llm.common import stored

ROWS, ANCHORS, TOGETHER = 50_000, 20_000, 64  # per task; per task; anchors at a time
BLOCKS = 8  # of dimensions
FEW = 0.02  # share of pairs from which on they are finished one by one
POSITIVE_STEPS = (0.5, 0.35, 0.2)  # thresholds as shares of the greatest possible score
NEGATIVE_STEPS = (0.85, 0.7, 0.5)  # as shares of the lowest window's upper end


class Vectors(NamedTuple):
    """Rounded vectors with the norms of their first 0, 1, ... blocks of dimensions."""

    values: np.ndarray
    norms: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, vectors: list[np.ndarray], scale: int, width: int) -> Vectors:
        """Shorter vectors are filled up with zeros."""
        values = np.zeros((len(vectors), width))
        for size in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == size]
            values[rows, :size] = np.floor(scale * np.stack([vectors[i] for i in rows]).astype(np.float64))
        ends = np.linspace(0, width, BLOCKS + 1).astype(np.int64)
        squares = np.cumsum(np.pad(values**2, ((0, 0), (1, 0))), axis=1)
        return cls(values, np.sqrt(squares[:, ends]), ends)


class Index:
    """Rows by block of dimensions, without what can't reach ``least`` times an anchor's norm."""

    def __init__(self, rows: Vectors, least: float):
        self.source = rows
        skipped = (rows.norms[:, 1:] < least).sum(axis=1)
        self.order = np.argsort(skipped, kind="stable")
        self.skipped = skipped[self.order]
        self.count = np.searchsorted(self.skipped, np.arange(BLOCKS), "right")
        self.values = [rows.values[self.order[:n], a:b]
                       for n, a, b in zip(self.count, rows.ends, rows.ends[1:])]
        self.norms = rows.norms[self.order]
        self.left_out = self.norms[np.arange(len(self.norms)), self.skipped]

    def matches(self, anchors: Vectors, least: np.ndarray,
                allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, anchor and score of the allowed pairs that reach the anchor's ``least``."""
        partial = np.zeros((len(self.order), len(anchors.values)))
        allowed = allowed[self.order]
        ends = self.source.ends
        for block in reversed(range(BLOCKS)):
            n = self.count[block]
            partial[:n] += self.values[block] @ anchors.values[:, ends[block]:ends[block + 1]].T
            if block > BLOCKS // 2:
                continue
            # Scores are whole numbers, so half a point covers rounding.
            alive = np.empty_like(allowed)
            alive[:n] = partial[:n] + np.outer(self.norms[:n, block], anchors.norms[:, block]) >= least - 0.5
            alive[n:] = partial[n:] + np.outer(self.left_out[n:], anchors.norms[:, -1]) >= least - 0.5
            alive &= allowed
            if np.count_nonzero(alive) <= FEW * alive.size:
                break
        i, j = np.nonzero(alive)
        score = partial[i, j]
        part = np.flatnonzero((self.skipped[i] > 0) | (block > 0))
        i = self.order[i]
        for at in range(0, len(part), 50_000):
            own = part[at:at + 50_000]
            score[own] = np.einsum("ij,ij->i", self.source.values[i[own]], anchors.values[j[own]])
        reached = score >= least[j]
        return i[reached], j[reached], score[reached]


def best_in_windows(rows: Vectors, ids: np.ndarray, anchors: Vectors, allowed, low: np.ndarray,
                    high: np.ndarray, steps: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``most`` best rows, ties by id, of every anchor and window.

    ``low`` and ``high`` have a row per anchor and a column per window, both ends
    belong to it.  ``steps`` has falling thresholds per anchor, of which the last
    must be at most the lowest ``low``.  ``allowed`` tells for some anchors which
    rows may be taken.  Yields arrays (anchor, window, row, score).
    """
    size = anchors.norms[:, -1]
    wanted = np.arange(len(size))
    for least in steps.T:
        if not len(wanted):
            break
        ratio = least[wanted] / np.maximum(size[wanted], 1e-9)
        index = Index(rows, ratio.min())
        wait = []
        for own in np.array_split(wanted, -(-len(wanted) // TOGETHER)):
            some = Vectors(anchors.values[own], anchors.norms[own], anchors.ends)
            i, j, score = index.matches(some, least[own], allowed(own))
            order = np.lexsort((ids[i], -score, j))
            i, j, score = i[order], j[order], score[order]
            full, found = np.ones(len(own), bool), []
            for w in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[own[j], w]) & (score <= high[own[j], w]))
                count = np.bincount(j[inside], minlength=len(own))
                full &= (count >= most) | (least[own] <= low[own, w]) | (low[own, w] > high[own, w])
                place = np.arange(len(inside)) - np.repeat(np.cumsum(count) - count, count)
                found.append((w, inside[place < most]))
            for w, inside in found:
                inside = inside[full[j[inside]]]
                yield own[j[inside]], np.full(len(inside), w), i[inside], score[inside]
            wait.append(own[~full])
        wanted = np.concatenate(wait)


def _compared(rows: DataFrame, anchors: DataFrame, scan, schema: str, counts) -> DataFrame:
    """``scan`` applied to every block of rows with every block of anchors."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-counts["rows"] // ROWS))
    parts = max(1, -(-counts["anchors"] // ANCHORS))

    def over(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    left = rows.withColumn("task", F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int")).withColumn("part", over(parts))
    right = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("task", over(tasks))
    return left.groupBy("task", "part").cogroup(right.groupBy("task", "part")).applyInPandas(scan, schema)


def _table(parts: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([p[c] for p in parts]) if parts else np.zeros(0, np.int64)
                         for c in columns})


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best negatives of every anchor and positive.

    A vector's component x counts as floor(``scale`` * x), and a score is the inner
    product of two such vectors; it is exact up to 2**53.  An anchor's positives
    are its ``positives`` best other rows of the same label.  A negative has another
    label and a score from ``low_percent`` to ``high_percent`` of the positive's.
    The higher score comes first, then the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, or
    with a vector that is null or has a null or non-finite component, take no part.
    Of rows with one id, the one of least label and vector counts.  A shorter
    vector is taken to go on with zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                    F.col(vector_col).alias("vector"), is_anchor.alias("anchor")))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                  .select("id", "row.*"), "vectors")
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                      F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = counts["width"]
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def same_label(some: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(some) and len(own):
            ids, a, b = some["id"].to_numpy(), some["label"].to_numpy(), own["label"].to_numpy()
            x, q = Vectors.of(list(some["vector"]), scale, width), Vectors.of(list(own["vector"]), scale, width)
            most, none = q.norms[:, -1] * x.norms[:, -1].max(), np.full((len(own), 1), -np.inf)
            steps = np.column_stack([*(share * most for share in POSITIVE_STEPS), none])
            anchor_ids = own["id"].to_numpy()
            for j, _, i, score in best_in_windows(
                    x, ids, q, lambda own: (a[:, None] == b[own]) & (ids[:, None] != anchor_ids[own]),
                    none, -none, steps, positives):
                parts.append({"anchor_id": anchor_ids[j], "positive_id": ids[i], "positive_score": score.astype(np.int64)})
        return _table(parts, ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _compared(rows, anchors, same_label, "anchor_id long, positive_id long, positive_score long", counts)
    # At most ``positives`` rows an anchor.
    windows = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
               .groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                         F.collect_list("positive_score").alias("scores")))
    anchors = stored(anchors.join(windows.withColumnRenamed("anchor_id", "id"), "id"), "windows")

    def other_label(some: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(some) and len(own):
            ids, a, b = some["id"].to_numpy(), some["label"].to_numpy(), own["label"].to_numpy()
            x, q = Vectors.of(list(some["vector"]), scale, width), Vectors.of(list(own["vector"]), scale, width)
            # An anchor with fewer positives has empty windows at the end.
            score_of, id_of = np.zeros((2, len(own), positives), np.int64)
            low, high = np.ones(score_of.shape), np.zeros(score_of.shape)
            for j, (names, scores) in enumerate(zip(own["positive_ids"], own["scores"])):
                id_of[j, :len(names)], score_of[j, :len(names)] = names, scores
                low[j, :len(names)] = -(-low_percent * scores // 100)
                high[j, :len(names)] = high_percent * scores // 100
            open_ = low <= high
            bottom = np.where(open_, low, np.inf).min(axis=1)
            top = np.where(open_, high, np.inf).min(axis=1)
            steps = np.column_stack([*(np.maximum(bottom, share * top) for share in NEGATIVE_STEPS), bottom])
            steps[~open_.any(axis=1)] = 0  # nothing to look for
            anchor_ids = own["id"].to_numpy()
            for j, w, i, score in best_in_windows(
                    x, ids, q, lambda own: (a[:, None] != b[own]) & open_[own].any(axis=1), low, high, steps, negatives):
                parts.append({"anchor_id": anchor_ids[j], "positive_id": id_of[j, w], "negative_id": ids[i],
                              "positive_score": score_of[j, w], "negative_score": score.astype(np.int64)})
        return _table(parts, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _compared(rows, anchors, other_label, "anchor_id long, positive_id long, negative_id long, "
                      "positive_score long, negative_score long", counts)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
