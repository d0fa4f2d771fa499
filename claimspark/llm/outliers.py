"""Quality rules and robust outliers among text statistics.

Fixed rules reject texts that are very short or mostly repeat themselves.  For
the others, the minimum-covariance-determinant method estimates how the
statistics of ordinary texts of one language and source spread: from several
starts, it fits a mean and covariance to the half of the texts that lie closest,
and repeats this until the half settles.  The half whose covariance has the least
determinant is taken.  Texts far from that centre by
Mahalanobis distance are rejected.  Outliers thus can't hide by widening the
spread themselves.  Where a language and source have few texts, these are compared
with all of their language, or with all texts if that has few as well.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from claimspark.llm.common import stored, whole_text

SYMBOLS = "#*$%&|<>"
VECTOR = ["word_length", "symbol_share", "repeated_lines", "repeated_words"]
# Least standard deviation of an estimate: what chance alone leaves in a text of about
# 100 words on six lines.  Most texts repeat nothing, so the nearer half shows no spread there.
SPREAD = [0.05, 0.02, 0.2, 0.12]
GROUP = ["group_lang", "group_source"]
TURNS = 4
STARTS = 4  # the medians, and texts picked at random
LEAST_ROWS = 50  # smaller groups are compared with a wider one
OUTSIDE = 1e-3  # share of normally distributed texts that would be rejected


def chi_square(p: float, k: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty)."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * math.sqrt(2 / (9 * k))) ** 3


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    n = len(words) - 2
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True,
                                 return_counts=True)
    hit = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[window] > 1)
    hit[starts] += 1
    np.add.at(hit, starts + 3, -1)
    return int((np.cumsum(hit)[:-1] > 0).sum())


def statistics_of(text: str) -> tuple[int, int, int, int, int, int]:
    """The counts of ``text_statistics`` and the lines that have a word."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_bytes = sum(map(len, words))
    chars = n_bytes if text.isascii() else sum(len(w.decode()) for w in words)
    symbols = len(data) - len(data.translate(None, SYMBOLS.encode()))
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words),
            len(lines))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text.  Words are runs without ASCII white space."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    @pandas_udf(", ".join(f"{name} long" for name in names))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(text) for text in texts], dtype="int64", columns=names)

    return count(text)


def _vector() -> list[Column]:
    """Transformed so that the spread doesn't depend on the value: logarithm for
    a mean, arc sine of the root for shares."""
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.col(part) / F.greatest(whole, F.lit(1)), F.lit(1))))
    return [F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
            share("n_symbols", F.col("word_chars")), share("n_dup_lines", F.col("n_lines")),
            share("n_repeat_words", F.col("n_words"))]


def _distance() -> Column:
    """Squared Mahalanobis distance from the joined estimate's centre."""
    off = [F.col(v) - F.col("centre")[i] for i, v in enumerate(VECTOR)]
    k = len(VECTOR)
    return sum((off[i] * off[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k)),
               F.lit(0.0))


def _scopes(rows: DataFrame) -> DataFrame:
    """Which texts each group is compared with, as ``scope``: those of its language
    and source (an array of both), of its language (an array of one) or all (an
    empty array), whichever is the first with ``LEAST_ROWS`` that pass the rules."""
    sizes = stored(rows.groupBy(*GROUP).agg(F.count_if(~F.col("base_failed")).alias("n")), "sizes")
    languages = sizes.groupBy(GROUP[0]).agg(F.sum("n").alias("n_lang"))
    return stored(sizes.join(languages, GROUP[0]).select(
        *GROUP, F.when(F.col("n") >= LEAST_ROWS, F.array(*GROUP))
        .when(F.col("n_lang") >= LEAST_ROWS, F.array(GROUP[0]))
        .otherwise(F.array().cast("array<string>")).alias("scope")), "scopes")


def _compared(rows: DataFrame, scopes: DataFrame) -> DataFrame:
    """The vectors of every scope in use; a text may belong to up to three."""
    wider = F.explode(F.array(F.array(*GROUP), F.array(GROUP[0]), F.array().cast("array<string>")))
    members = scopes.select(*GROUP, wider.alias("scope")).join(
        scopes.select("scope").distinct(), "scope", "left_semi")
    return stored(rows.join(members, GROUP).select("scope", *VECTOR), "compared")


def _fitted(rows: DataFrame) -> DataFrame:
    """Mean, inverse covariance and its determinant for each scope and start."""
    pairs = list(combinations_with_replacement(range(len(VECTOR)), 2))
    sums = rows.groupBy("scope", "start").agg(
        F.array(*(F.avg(v) for v in VECTOR)).alias("centre"),
        F.array(*(F.covar_pop(VECTOR[i], VECTOR[j]) for i, j in pairs)).alias("spread"))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inverses, sizes = [], []
            for spread in batch["spread"]:
                table = np.zeros((len(VECTOR), len(VECTOR)))
                for (i, j), value in zip(pairs, spread):
                    table[i, j] = table[j, i] = value
                table += np.diag(np.square(SPREAD))
                inverses.append(np.linalg.inv(table).ravel())
                sizes.append(np.linalg.det(table))
            yield batch[["scope", "start", "centre"]].assign(inverse=inverses, determinant=sizes)

    return sums.mapInPandas(invert, "scope array<string>, start int, centre array<double>, "
                                    "inverse array<double>, determinant double")


def _near_half(measured: DataFrame) -> DataFrame:
    """The rows whose distance is at most the median of their scope and start.

    Once written, the medians are known to be few, and the join needn't bring a
    scope's rows together.
    """
    middle = measured.groupBy("scope", "start").agg(
        F.percentile_approx("distance", 0.5, 10_000).alias("middle"))
    return measured.join(stored(middle, "medians"), ["scope", "start"]).where("distance <= middle")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per scope: ``centre``, ``inverse`` and ``middle``, the median distance.

    A scope's rows are only ever summed up or compared with its estimate, so one
    scope may hold the whole table.  The nearer half must outnumber the
    statistics, which only a table of under nine texts can fail to give.
    """
    medians = F.array(*(F.percentile_approx(v, 0.5, 10_000) for v in VECTOR))
    picked = [F.min_by(F.array(*VECTOR), F.xxhash64(*VECTOR, F.lit(i))) for i in range(1, STARTS)]
    starts = rows.groupBy("scope").agg(F.count("*").alias("n"), F.array(medians, *picked).alias("centres"))
    plain = np.diag(1 / np.square(SPREAD)).ravel().tolist()
    found = starts.where(F.col("n") > 2 * len(VECTOR)).select(
        "scope", F.posexplode("centres").alias("start", "centre"),
        F.array(*map(F.lit, plain)).alias("inverse"))
    for turn in range(TURNS):
        measured = rows.join(stored(found, f"estimates_{turn}"), "scope").withColumn("distance", _distance())
        found = _fitted(_near_half(measured))
    found = stored(found.groupBy("scope").agg(
        F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start")).alias("best"))
        .select("scope", "best.*"), "last_estimates")
    middle = (rows.join(found, "scope").withColumn("distance", _distance()).groupBy("scope")
              .agg(F.percentile_approx("distance", 0.5, 10_000).alias("middle")))
    return stored(found.join(middle, "scope"), "estimates")


def quality_rules(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every text by fixed rules, then by its distance from texts like it.

    Returns ``id_col``, the statistics, ``base_failed`` (fewer than 50 words, or
    over half of the words in repeated three-word windows), ``distance`` and
    ``kept``.  Null texts count as empty, a null language or source as the empty
    name.  If under nine texts in all pass the rules, ``distance`` is null and
    the rules alone decide.  Rows of one id are judged each.
    """
    rows = df.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias(GROUP[0]),
        F.coalesce(F.col(source_col), F.lit("")).alias(GROUP[1]),
        text_statistics(whole_text(text_col)).alias("x")).select("id", *GROUP, "x.*")
    rows = rows.withColumns(dict(zip(VECTOR, _vector()))).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    rows = stored(rows, "statistics")
    scopes = _scopes(rows)
    estimates = robust_estimates(_compared(rows.where("not base_failed"), scopes))
    # The nearer half underrates the spread; the median distance sets it right.
    scale = F.greatest(F.lit(1.0), F.col("middle") / chi_square(0.5, len(VECTOR)))
    distance = (_distance() / scale).alias("distance")
    return (rows.join(scopes.join(estimates, "scope"), GROUP, "left").select("*", distance)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "distance",
                    (~F.col("base_failed") & F.coalesce(
                        F.col("distance") <= chi_square(1 - OUTSIDE, len(VECTOR)), F.lit(True))).alias("kept")))
