"""Byte-pair encoding of many words at once, and decoding.

The words that a worker hasn't met are laid end to end in one array of symbols.
Binary search over the sorted keys of all mergeable pairs gives the rank of
every adjacent pair.  In each round every word merges its pair of lowest rank,
wherever it occurs in the word, and only pairs beside a merge are looked up
again.  Words that have no pair left leave the array, so a long word costs
rounds over itself alone.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from claimspark.llm.byte_words import PRETOKEN, byte_symbols, read_model, special_pattern, words
from claimspark.llm.common import whole_text

WORDS_KEPT = 900_000  # per Python worker, about 200 bytes each
NEVER = np.int64(2**62)  # the rank of a pair that doesn't merge


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


class PairMerger:
    """The merges of a byte-level vocabulary as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.byte_ids = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        first, second, merged = (np.array([vocabulary[name(m)] for m in merges], np.int64) for name in (
            lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        keys = _pair_key(first, second)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged
        made = np.full(max(vocabulary.values()) + 1, -1)
        made[merged[::-1]] = np.arange(len(merged))[::-1]
        # Where a merge's parts are all made before it, a merge can't bring up a
        # pair of lower rank, and equal pairs of a word may merge together.
        self.in_order = (len(np.unique(merged)) == len(merged)
                         and bool((np.maximum(made[first], made[second]) < np.arange(len(merged))).all()))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(a), NEVER)
        key = _pair_key(a, b)
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], NEVER)

    def merge(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts`` in ``data``, and each id's first byte."""
        symbol = self.byte_ids[np.frombuffer(data, np.uint8)]
        at = np.arange(len(symbol))
        word = np.zeros(len(symbol), np.int64)
        word[starts[1:]] = 1
        word = np.cumsum(word)
        rank = np.full(len(symbol), NEVER)  # of the pair that starts at each symbol
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        done = []
        while len(symbol):
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(begin, append=len(word))
            lowest = np.minimum.reduceat(rank, begin)
            ended = lowest == NEVER
            if ended.any():
                out = np.repeat(ended, sizes)
                done.append((symbol[out], at[out]))
                stay = ~out
                symbol, at, word, rank = symbol[stay], at[stay], word[stay], rank[stay]
                sizes, lowest = sizes[~ended], lowest[~ended]
                if not len(symbol):
                    break
            spots = np.flatnonzero(rank == np.repeat(lowest, sizes))
            if self.in_order:
                # In a run such as "aaaa" every other pair merges, from the left.
                fresh = np.diff(spots, prepend=-2) > 1
                order = np.arange(len(spots))
                spots = spots[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            else:
                spots = spots[np.diff(word[spots], prepend=-1) != 0]
            symbol[spots] = self.merged[rank[spots]]
            stay = np.ones(len(symbol), bool)
            stay[spots + 1] = False
            spots = spots - np.arange(len(spots))  # each merge before took one place
            symbol, at, word, rank = symbol[stay], at[stay], word[stay], rank[stay]
            beside = np.concatenate([spots, spots[spots > 0] - 1])
            rank[beside] = NEVER
            beside = beside[beside + 1 < len(word)]
            beside = beside[word[beside] == word[beside + 1]]
            rank[beside] = self._ranks(symbol[beside], symbol[beside + 1])
        if not done:
            return symbol, at
        symbol, at = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(at, kind="stable")
        return symbol[order], at[order]


def _joined(pieces: list[str]) -> tuple[bytes, np.ndarray]:
    """The bytes of all pieces, none of them empty, and where each begins."""
    data = "".join(pieces).encode()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(sizes) - sizes
    if len(data) == sizes.sum():
        return data, first
    characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return data, characters[first]


class ByteBpe:
    """Encodes and decodes texts; repeated words are looked up."""

    def __init__(self, path: str):
        spec = read_model(path)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merger = PairMerger(vocabulary, merges)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.special = special_pattern(spec)
        self.special_ids = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        self.shown = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
                      for token, i in {**vocabulary, **added}.items()}
        self.words: dict[str, bytes] = {}

    def _encoded(self, pieces: list[str], ends: np.ndarray | None = None) -> Iterator[bytes]:
        """Ids of groups of pretokens; ``ends`` has the byte behind each group."""
        data, starts = _joined(pieces)
        ids, at = self.merger.merge(data, starts)
        raw, begin = ids.astype("<u4").tobytes(), 0
        for end in (4 * np.searchsorted(at, ends)).tolist():
            yield raw[begin:end]
            begin = end

    def _learn(self, new: list[str]) -> None:
        sizes = np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in new), np.int64, len(new))
        pieces = PRETOKEN.findall(" " + " ".join(new))
        self.words.update(zip(new, self._encoded(pieces, np.cumsum(sizes + 1))))

    def _sections(self, text: str) -> list[str]:
        """The text cut before and behind every special string."""
        if not self.special or not self.special.search(text):
            return [text]
        return re.split(f"({self.special.pattern})", text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        sections = [self._sections(text) for text in texts]
        # Every other section is a special string.
        parts = [words(section) for own in sections for section in own[::2]]
        new = set().union(*(own[1:] for own in parts)).difference(self.words)
        if new:
            self._learn(list(new))
        firsts = [PRETOKEN.findall(own[0]) for own in parts]
        sizes = [len("".join(own).encode()) for own in firsts]
        heads = self._encoded([p for own in firsts for p in own], np.cumsum(sizes, dtype=np.int64))
        plain = iter([head + b"".join(map(self.words.__getitem__, own[1:])) for head, own in zip(heads, parts)])
        return [b"".join(self.special_ids[section] if i % 2 else next(plain) for i, section in enumerate(own))
                for own in sections]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.shown.__getitem__, tokens)).decode(errors="replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteBpe:
    """One per file and Python worker, with what it has looked up."""
    return ByteBpe(path)


def encode_and_decode(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the tokenizer file at ``path``, and decode the ids.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, one row per row of ``df``.  Null and empty texts
    have no ids and decode to the empty text.  Special strings inside a text are
    their own ids; no begin or end id is added and nothing is cut off or padded.
    Ids may be null or repeat; other columns are not looked at.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                ids = model.encode(part["body"].tolist())
                yield pd.DataFrame({"id": part["id"].array, "n_tokens": [len(x) // 4 for x in ids],
                                    "ids": ids, "decoded": [model.decode(x) for x in ids]})

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"id {kind}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id_col)
