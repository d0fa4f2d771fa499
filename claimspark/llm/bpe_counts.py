"""Token counts by byte-pair merging with a heap and a linked list.

A pretoken starts as one symbol per byte.  The adjacent pair of lowest rank is
merged again and again; every merge leaves one symbol fewer, so the count is
the number of bytes minus the number of merges.  No token ids are made.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf

from claimspark.llm.byte_words import PRETOKEN, byte_symbols, read_model, special_pattern, words
from claimspark.llm.common import Memo, Numbers

# Entries kept per Python worker, about 100 bytes each.
WORDS_KEPT, PRETOKENS_KEPT = 900_000, 200_000


SENTENCE_SIGNS = tuple(".,;:!?")


def merged_length(symbols: list[int], ranks: dict[int, int], results: list[int]) -> int:
    """How many symbols are left after all merges.

    ``ranks`` has the rank of each pair that merges, under ``a << 32 | b``, and
    ``results`` the symbol that the merge of each rank gives.
    """
    n, rank_of = len(symbols), ranks.get
    # The rank of the pair that starts at each place; -1 if it doesn't merge.
    now = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
    heap = [rank << 32 | i for i, rank in enumerate(now) if rank >= 0]
    if not heap:
        return n
    heapify(heap)
    now.append(-1)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        entry = heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        if now[i] != rank:
            continue  # one of the two was merged meanwhile
        j = after[i]
        symbols[i] = merged = results[rank]
        after[i] = k = after[j]
        now[i] = now[j] = -1
        merges += 1
        if k < n:
            before[k] = i
            now[i] = rank = rank_of(merged << 32 | symbols[k], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | i)
        h = before[i]
        if h >= 0:
            now[h] = rank = rank_of(symbols[h] << 32 | merged, -1)
            if rank >= 0:
                heappush(heap, rank << 32 | h)
    return n - merges


class TokenCounter:
    """Counts the tokens of texts; repeated words are looked up."""

    def __init__(self, path: str):
        spec = read_model(path)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        number = Numbers(zip(byte_symbols(), range(256)))  # a byte's symbol has its value
        self.ranks, self.results = {}, []
        for rank, (a, b) in enumerate(merges):
            self.ranks[number[a] << 32 | number[b]] = rank
            self.results.append(number[a + b])
        self.special = special_pattern(spec)
        self.pretokens = Memo(self._pretoken, PRETOKENS_KEPT)
        self.words = Memo(self._word, WORDS_KEPT)

    def _pretoken(self, pretoken: str) -> int:
        return merged_length(list(pretoken.encode()), self.ranks, self.results)

    def _word(self, word: str) -> int:
        """Tokens of a word after a space.  Letters alone are one pretoken, and a
        sentence sign behind them is a token of its own."""
        if word.isalpha():
            return self._pretoken(" " + word)
        if word[-1:] in SENTENCE_SIGNS and word[:-1].isalpha():
            return self.words[word[:-1]] + 1
        return self._plain(" " + word)

    def _plain(self, text: str) -> int:
        return sum(map(self.pretokens.__getitem__, PRETOKEN.findall(text)))

    def count(self, text: str) -> int:
        if self.special:
            parts = self.special.split(text)
            if len(parts) > 1:
                return len(parts) - 1 + sum(map(self._without_special, parts))
        return self._without_special(text)

    def _without_special(self, text: str) -> int:
        first, *rest = words(text)
        return self._plain(first) + sum(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One per file and Python worker, with what it has looked up."""
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Tokens of each text under the tokenizer file at ``path``, as a long.

    Null and empty texts have 0 tokens.  Special strings inside a text count as
    one token each, no begin or end token is added, nothing is truncated.
    """
    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path).count)

    return count(F.coalesce(text, F.lit("")))
