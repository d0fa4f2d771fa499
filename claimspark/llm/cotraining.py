"""A quality classifier trained from two views of a page.

One classifier sees only the text, the other only the page's metadata.  In each
round, either labels the unlabelled texts that it is surest of for the other to
learn from.  How sure it must be is measured by its calibrated chances: they must
close half of the gap between how common the label is anyway and certainty.  A view
that says little thus teaches little.  Each view's scores are then calibrated on labelled rows that neither
has seen, and the calibrated views are combined by the weight they earn there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from claimspark.llm.common import whole_text

SAMPLE_LABELLED = 12_000  # rows to train and calibrate on, about
SAMPLE_UNLABELLED = 12_000
ROUNDS, SURE, TAKEN = 4, 0.5, 0.1  # share of the gap to close; most of the pool that a round labels
KINDS = 8  # of characters, below
BUCKETS = 32  # for the names of languages and sources


def _character_kinds() -> np.ndarray:
    """Per byte: other sign, blank, line end, digit, small or capital letter,
    sentence sign, part of a non-ASCII letter."""
    kinds = np.zeros(256, np.uint8)
    for kind, chars in enumerate((b" \t", b"\n\r", b"0123456789", bytes(range(97, 123)),
                                  bytes(range(65, 91)), b".,;:?'\"()-", bytes(range(128, 256))), 1):
        kinds[list(chars)] = kind
    return kinds


_KINDS = _character_kinds()


def text_features(text: str) -> np.ndarray:
    """How often one kind of character follows another, and how varied the words
    and lines are."""
    data = text.encode()
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS).astype(np.float32)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.concatenate([np.sqrt(pairs / max(1, len(data))), [
        len(set(words)) / n, len(set(words)) / n**0.8, repeats, len(set(lines)) / len(lines),
        np.log1p(n) / 10, 1]]).astype(np.float32)


def _metadata(lang: Column, source: Column, n_chars: Column) -> Column:
    """Numbers of the metadata features that hold for a page."""
    name = lambda column, salt: F.pmod(F.xxhash64(F.coalesce(column, F.lit("")), F.lit(salt)), F.lit(BUCKETS))
    size = F.least(F.floor(F.log2(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0)) + 1)), F.lit(BUCKETS - 1))
    return F.array(name(lang, "lang"), name(source, "source") + BUCKETS, size + 2 * BUCKETS).cast("array<int>")


def _one_hot(numbers: pd.Series) -> np.ndarray:
    table = np.zeros((len(numbers), 3 * BUCKETS + 1), np.float32)
    table[:, -1] = 1
    if len(numbers):
        table[np.arange(len(numbers))[:, None], np.stack(numbers)] = 1
    return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, shrink: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    x, weights = x.astype(np.float64), np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ weights)
        slope = x.T @ (y - p) - shrink * weights
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + shrink * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


class Views(NamedTuple):
    """Weights of the text view, the metadata view, and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray
    passed_on: tuple[int, int] = (0, 0)  # labels that text and metadata gave each other

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: text view, metadata view and both, from 0 to 1."""
        views = np.stack([text @ self.text, metadata @ self.metadata, np.ones(len(text))], 1)
        return _sigmoid(np.column_stack([views[:, :2], np.clip(views, -12, 12) @ self.combined]))


def _calibrated(held: np.ndarray, y: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Chances for the ``scores`` of a view, by its scores ``held`` of rows labelled ``y``."""
    line = lambda values: np.column_stack([np.clip(values, -12, 12), np.ones(len(values))])
    return _sigmoid(line(scores) @ logistic(line(held), y, 0.1))


def cotrain(x: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> Views:
    """Train on the labels ``y`` of two views ``x`` and on an unlabelled ``pool``.

    Every fourth labelled row is kept for calibration.
    """
    held = np.arange(len(y)) % 4 == 3
    taught = [np.full(len(pool[0]), np.nan) for _ in x]  # labels that a view got from the other
    weights = [np.zeros(view.shape[1]) for view in x]
    for turn in range(ROUNDS):
        for i, view in enumerate(x):
            own = ~np.isnan(taught[i])
            weights[i] = logistic(np.concatenate([view[~held], pool[i][own]]),
                                  np.concatenate([y[~held], taught[i][own]]))
        if turn == ROUNDS - 1:
            break
        for i in (0, 1):
            p = _calibrated(x[i][held] @ weights[i], y[held], pool[i] @ weights[i])
            for label, sure in ((1.0, p), (0.0, 1 - p)):
                common = (y == label).mean()
                surest = np.argsort(-sure, kind="stable")[:int(TAKEN * common * len(p))]
                surest = surest[sure[surest] >= common + SURE * (1 - common)]
                fresh = surest[np.isnan(taught[1 - i][surest])]
                taught[1 - i][fresh] = label
    views = np.column_stack([*(np.clip(v[held] @ w, -12, 12) for v, w in zip(x, weights)), np.ones(held.sum())])
    passed_on = tuple(int((~np.isnan(labels)).sum()) for labels in reversed(taught))
    return Views(*weights, logistic(views, y[held], 0.1), passed_on)


def _rows(df: DataFrame, id_col: str, text_col: str, more: list[Column]) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("body"),
                     _metadata(F.col("lang"), F.col("source"), F.col("n_chars")).alias("page"), *more)


def fit_quality(df: DataFrame, labels: DataFrame, label_col: str = "quality",
                id_col: str = "doc_id", text_col: str = "text") -> Views:
    """Train on about ``SAMPLE_LABELLED`` rows of ``labels`` (1 good, 0 bad) and
    ``SAMPLE_UNLABELLED`` other rows of ``df``, both picked by a hash of the id.

    Null labels and ids count as unlabelled.  If one of the two labels is
    missing, every page scores alike.
    """
    @pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    share = lambda most, n: int(min(1.0, most / max(1, n)) * 1_000_000)
    place = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1_000_000))
    n_known, n_all = known.count(), df.count()
    known = known.where(place < share(SAMPLE_LABELLED, n_known))
    ids = df.select(F.col(id_col).alias("id")).where(place < max(
        share(SAMPLE_LABELLED, n_known), share(SAMPLE_UNLABELLED, n_all - n_known)))
    picked = ids.join(known, "id", "left").where(F.col("label").isNotNull() | (
        place < share(SAMPLE_UNLABELLED, n_all - n_known)))
    wanted = picked.dropDuplicates(["id"])
    sample = _rows(df, id_col, text_col, []).join(wanted, "id").select(
        "id", "page", "label", features("body").alias("text")).toPandas().sort_values("id")
    text = np.stack(sample["text"]) if len(sample) else np.zeros((0, len(text_features(""))))
    page, label = _one_hot(sample["page"]), sample["label"].to_numpy(np.float64)
    some = ~np.isnan(label)
    if len(set(label[some])) < 2:
        return Views(np.zeros(text.shape[1]), np.zeros(page.shape[1]), np.array([0, 0, 12.0]))
    return cotrain([text[some], page[some]], label[some], [text[~some], page[~some]])


def quality_scores(df: DataFrame, model: Views, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every page of ``df`` by its text, ``lang``, ``source`` and ``n_chars``.

    Returns ``id_col``, ``text_score``, ``page_score``, ``score`` (0 to 1) and
    ``kept``, a score of at least 0.5.  Null texts count as empty, other nulls
    as a value of their own.  Rows of one id are scored each.
    """
    @pandas_udf("text_score double, page_score double, score double")
    def score(texts: pd.Series, pages: pd.Series) -> pd.DataFrame:
        found = [np.zeros((0, 3))]
        for at in range(0, len(texts), 2048):
            part = slice(at, at + 2048)
            found.append(model.score(np.stack([text_features(t) for t in texts[part]]), _one_hot(pages[part])))
        return pd.DataFrame(np.concatenate(found), columns=["text_score", "page_score", "score"])

    return (_rows(df, id_col, text_col, []).select(F.col("id").alias(id_col), score("body", "page").alias("x"))
            .select(id_col, "x.*").withColumn("kept", F.col("score") >= 0.5))
