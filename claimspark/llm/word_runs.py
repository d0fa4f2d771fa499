"""Periodic runs of words, found through string synchronising sets.

A run is a stretch of words that repeats with a smallest period q, at least
three times over, and that no neighbouring word extends.

Periods up to ``SMALL`` come from comparing the text with itself shifted.  For
longer ones the scales t = 4, 8, 16, ... each cover the periods from 3t - 2 to
6t - 3.  Every stretch of t words has a hash, and a position is selected when
the least hash among the t + 1 stretches from there on is the first or the last.
So equal surroundings of 2t words select equal positions.  Stretches inside a
region of period t / 3 or less take no part in the choice, as they would tie;
the runs already found tell where these regions are.  Any run with a period of
the scale then holds two selected positions one period apart with equal
surroundings (the region can't fill a whole period and what follows it).  Such
pairs propose periods, and comparing words on both sides gives the exact run.

The texts of a batch are searched as one string, with a word of its own behind
each text, so no run crosses from one into the next.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from claimspark.llm.common import Numbers, whole_text

LEAST_WORDS = 24
REPEATS = 3  # the search relies on it
SMALL = 9  # longest period that is found by shifting
BATCH_WORDS = 500_000
TAKES_NO_PART = np.uint64(2**64 - 1)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _doubled(stretch: np.ndarray, length: int) -> np.ndarray:
    """Hashes of stretches of twice the length."""
    return _mix(stretch[:-length] * np.uint64(0x9E3779B97F4A7C15) + stretch[length:])


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words two arrays share; reads little beyond them."""
    size, at, end = 64, 0, min(len(a), len(b))
    while at < end:
        unlike = a[at:at + size][:end - at] != b[at:at + size][:end - at]
        if unlike.any():
            return at + int(unlike.argmax())
        at, size = at + size, 2 * size
    return end


def selected(stretch: np.ndarray, length: int, periodic: list[tuple[int, int]]) -> np.ndarray:
    """The synchronising set for stretches of ``length`` words with the given hashes.

    ``periodic`` lists ranges of positions whose stretches take no part.
    """
    name = np.minimum(stretch, TAKES_NO_PART - np.uint64(1))
    for begin, end in periodic:
        name[begin:end] = TAKES_NO_PART
    least, width = name, 1
    while 2 * width <= length:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if len(least) <= 1:
        return np.zeros(0, np.int64)
    least = np.minimum(least[:-1], least[1:])  # over length + 1 stretches
    first, last = name[:len(least)], name[length:length + len(least)]
    return np.flatnonzero((least != TAKES_NO_PART) & ((least == first) | (least == last)))


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of three periods or more in an array of word numbers, by start."""
    found: dict[tuple[int, int], int] = {}  # (start, end) -> smallest period
    total = len(words)
    for period in range(1, min(SMALL, total // REPEATS) + 1):
        same = np.flatnonzero(words[:-period] == words[period:])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            begins = same[np.append(0, breaks + 1)]
            ends = same[np.append(breaks, len(same) - 1)] + 1 + period
            long = ends - begins >= REPEATS * period
            for span in zip(begins[long].tolist(), ends[long].tolist()):
                found.setdefault(span, period)
    length, stretch = 1, _mix(words.astype(np.uint64) + np.uint64(1))
    while REPEATS * (3 * length - 2) <= total:
        around = _doubled(stretch, length)  # of 2 * length words
        if 6 * length - 3 > SMALL:
            periodic = [(a, b - length + 1) for (a, b), q in found.items()
                        if 3 * q <= length <= b - a]
            spots = selected(stretch, length, periodic)
            spots = spots[spots < len(around)]
            _propose(words, spots, around[spots], length, found)
        length, stretch = 2 * length, around
    return sorted(Run(a, b - a, q) for (a, b), q in found.items())


def _propose(words: np.ndarray, spots: np.ndarray, around: np.ndarray, length: int,
             found: dict[tuple[int, int], int]) -> None:
    """Add the runs whose period is the distance of two spots with equal surroundings."""
    low, high = max(3 * length - 2, SMALL + 1), 6 * length - 3
    pairs = []
    for step in range(1, len(spots)):
        apart = spots[step:] - spots[:-step]
        if apart.min() > high:
            break
        fit = np.flatnonzero((apart >= low) & (apart <= high) & (around[step:] == around[:-step]))
        pairs += zip(apart[fit].tolist(), spots[fit].tolist())
    seen = (0, 0)  # the last period and where equality with it ended
    for period, at in sorted(pairs):
        if period == seen[0] and at < seen[1]:
            continue
        ahead = at + _equal_ahead(words[at:], words[at + period:])
        back = at - _equal_ahead(words[:at][::-1], words[:at + period][::-1][:at])
        seen = (period, ahead)
        if ahead + period - back >= REPEATS * period:
            found.setdefault((back, ahead + period), period)


class _Text(NamedTuple):
    words: list[bytes]
    runs: list[Run]

    def collapsed(self) -> str:
        """The text with one period left of every run."""
        if not self.runs:
            return b" ".join(self.words).decode()
        keep = np.ones(len(self.words), bool)
        for run in self.runs:
            keep[run.start + run.period:run.start + run.length] = False
        return b" ".join([self.words[i] for i in np.flatnonzero(keep)]).decode()


def _search(texts: list[list[bytes]], least: int) -> list[_Text]:
    """The runs of ``least`` words or more of each text."""
    number = Numbers()
    parts, begins, size = [], [], 0
    for i, words in enumerate(texts):
        parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array([-1 - i])]
        begins.append(size)
        size += len(words) + 1
    runs: list[list[Run]] = [[] for _ in texts]
    for run in find_runs(np.concatenate(parts)) if parts else ():
        if run.length >= least:
            i = int(np.searchsorted(begins, run.start, "right")) - 1
            runs[i].append(run._replace(start=run.start - begins[i]))
    return [_Text(*pair) for pair in zip(texts, runs)]


def periodic_runs(df: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Runs of words in every whole text, and the text without their repetition.

    Words are cut at ASCII white space and numbered from 0.  Returns one row per
    row of ``df``: ``id_col``, ``n_words``, ``runs`` (structs of ``start``,
    ``length`` and smallest ``period``, by start and period; each has ``least``
    words and three periods or more) and ``collapsed``, the words joined by one
    space, without those that a run contains after its first period.  Null, empty
    and wordless texts have no runs and collapse to the empty text.  Ids may be
    null or repeat; other columns are not looked at.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode().split() for text in batch["body"]]
            sizes = np.array([len(words) for words in texts], np.int64)
            for part in np.split(np.arange(len(texts)), np.flatnonzero(
                    np.diff(np.cumsum(sizes) // BATCH_WORDS)) + 1):
                done = _search([texts[i] for i in part], least)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part].array, "n_words": sizes[part],
                    "runs": [[run._asdict() for run in sorted(text.runs, key=lambda r: (r.start, r.period))]
                             for text in done],
                    "collapsed": [text.collapsed() for text in done]})

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        scan, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)
