"""Length buckets of least padding, and token-budget batches inside them.

Sequences that are padded to a common length waste the difference.  The global
histogram of lengths is small, as a corpus of n tokens has at most about the root
of 2n different ones.  Dynamic programming over it finds the bucket boundaries with
the least padding overall.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from claimspark.llm.common import stored

ROWS_PER_GROUP = 50_000  # documents of a bucket that one task puts into batches


class Bucket(NamedTuple):
    longest: int  # documents are padded to this length
    rows: int


def _last_starts(lengths: list[int], seen: list[int], best: list[int]) -> tuple[list[int], list[int]]:
    """Allow one bucket more than ``best``, the least totals up to each length.

    Returns the new totals and where each one's last bucket starts.  A last
    bucket from i to j costs best[i - 1] + lengths[j] * (seen[j + 1] - seen[i]):
    for each i a line over lengths[j], and later ones fall more steeply.  So only
    the lower envelope is kept, and the search along it never goes back.
    """
    lines, at, totals, starts = [], 0, best[:1], [0]
    for j in range(1, len(lengths)):
        slope, base = seen[j], best[j - 1]
        while len(lines) > 1:
            (s1, b1, _), (s2, b2, _) = lines[-2:]
            if (base - b1) * (s2 - s1) > (b2 - b1) * (slope - s1):
                break
            lines.pop()
        lines.append((slope, base, j))
        at, x = min(at, len(lines) - 1), lengths[j]
        while at + 1 < len(lines) and lines[at + 1][1] - lines[at + 1][0] * x <= lines[at][1] - lines[at][0] * x:
            at += 1
        totals.append(lines[at][1] + x * (seen[j + 1] - lines[at][0]))
        starts.append(lines[at][2])
    return totals, starts


def best_buckets(lengths: list[int], rows: list[int], buckets: int) -> list[Bucket]:
    """Boundaries that minimise the padded total of a histogram in ascending order."""
    lengths, seen = list(map(int, lengths)), [0, *accumulate(map(int, rows))]
    best = [length * n for length, n in zip(lengths, seen[1:])]
    starts = [[0] * len(lengths)]
    for _ in range(min(buckets, len(lengths)) - 1):
        best, last = _last_starts(lengths, seen, best)
        starts.append(last)
    found, j = [], len(lengths) - 1
    while j >= 0:
        i = starts.pop()[j]
        found.append(Bucket(lengths[j], seen[j + 1] - seen[i]))
        j = i - 1
    return found[::-1]


def length_batches(df: DataFrame, length_col: str, buckets: int = 16, budget: int = 65_536,
                   id_col: str = "doc_id") -> DataFrame:
    """Assign every document to a bucket and a batch.

    ``length_col`` holds the tokens of each document; null counts as 0.  Returns
    ``id_col``, ``n_tokens``, ``bucket`` (the length that the document is padded
    to) and ``batch``, unique over all buckets.  A batch never holds more than
    ``budget`` tokens with its padding, but for a document that is longer alone.
    Equal ids are placed each; an empty table gives an empty result.
    """
    rows = df.select(F.col(id_col).alias("id"),
                     F.coalesce(F.col(length_col).cast("long"), F.lit(0)).alias("n_tokens"))
    # Written once: the lengths are read for the histogram and again for the batches.
    rows = stored(rows, "lengths").withColumn("padded", F.greatest("n_tokens", F.lit(1).cast("long")))
    histogram = sorted((r.padded, r["count"]) for r in rows.groupBy("padded").count().collect())
    found = best_buckets([n for n, _ in histogram], [n for _, n in histogram], buckets)
    bucket, groups, fits = (F.lit(None).cast("long") for _ in range(3))
    for b in reversed(found):
        inside = F.col("padded") <= b.longest
        bucket = F.when(inside, F.lit(b.longest).cast("long")).otherwise(bucket)
        groups = F.when(inside, F.lit(b.rows // ROWS_PER_GROUP + 1).cast("long")).otherwise(groups)
        fits = F.when(inside, F.lit(max(1, budget // b.longest)).cast("long")).otherwise(fits)
    # A large bucket is dealt over groups of bounded size, so no task holds it whole.
    rows = rows.select("id", "n_tokens", bucket.alias("bucket"), fits.alias("fits"),
                       F.pmod(F.xxhash64("id"), groups).alias("group"))
    place = F.row_number().over(Window.partitionBy("bucket", "group").orderBy("id")) - 1
    return rows.select(F.col("id").alias(id_col), "n_tokens", "bucket", F.concat_ws(
        "-", "bucket", "group", F.floor(place / F.col("fits"))).alias("batch"))
