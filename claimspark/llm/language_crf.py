"""Word-by-word language labels from a linear-chain conditional random field.

Every word has features: its first and last letters, its letter triples, and
itself if it is in the learned lexicon.  Their weights say how well the word
fits each language; transition weights say how readily one language follows
another.  Forward and backward sums give each word's probability per language,
and the mean over a text gives the text's language.

Training texts have one language each.  To learn how languages alternate, they
are cut into spans that are joined in random order.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice
from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from claimspark.llm.common import Numbers, whole_text

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
SAMPLE_TEXTS = 60  # for each language, about
SPAN, SEQUENCE = 16, 64  # words of a training span and of a joined sequence
STEPS, RATE, SHRINK = 40, 0.15, 1e-3
LEAST_USES = 3  # of a feature in the training texts
WORDS_KEPT = 600_000  # per Python worker, about 130 bytes each
WORDS_AT_ONCE = 400_000
LEARNT_AT_ONCE = 50_000


def features(word: str) -> list[str]:
    first, last = "^" + word[:3], word[-3:] + "$"
    return [word, first, first[:2], first[:3], last, last[-2:], last[-3:],
            *["~" + word[i:i + 3] for i in range(len(word) - 2)]]


class Field(NamedTuple):
    """A trained model."""

    languages: list[str]
    numbers: dict[str, int]  # of the features
    weights: np.ndarray      # features x languages, last row 0
    moves: np.ndarray        # languages x languages, to the exponent


def forward_backward(fit: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of each language for each word.

    ``fit`` holds the exponents of all texts' words one after another; every
    text has a word.  One step handles the same place in all texts that are so
    long.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    for t, n in enumerate(live):
        at = starts[:n] + t
        now = fit[at] if t == 0 else (ahead[at - 1] @ moves) * fit[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = starts[:live[t]] + t
        now = (fit[at] * back[at]) @ moves.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> Field:
    """Fit the model to texts of one known language each, by gradient ascent."""
    languages, pick = sorted(set(labels)), np.random.default_rng(seed)
    spans = [(languages.index(label), words[i:i + SPAN]) for text, label in zip(texts, labels)
             for words in [WORD.findall(text.lower())] for i in range(0, len(words), SPAN)]
    pick.shuffle(spans)
    words = [w for _, span in spans for w in span]
    truth = np.array([label for label, span in spans for _ in span], np.int64)
    truth = truth[:len(words) // SEQUENCE * SEQUENCE or None]
    words = words[:len(truth)]
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    index = np.array([distinct[w] for w in words], np.int64)
    uses = Counter()
    for word, n in Counter(words).items():
        uses.update(dict.fromkeys(features(word), n))
    numbers = {f: i for i, f in enumerate(f for f, n in uses.items() if n >= LEAST_USES)}
    own = [[numbers[f] for f in features(w) if f in numbers] or [len(numbers)] for w in distinct]
    flat, sizes = np.concatenate([np.zeros(0, np.int64), *own]).astype(np.int64), np.array(list(map(len, own)))
    k, n = len(languages), len(numbers) + 1
    weights, moves = np.zeros((n, k)), np.zeros((k, k))
    if not words or k < 2:
        return Field(languages, numbers, weights, np.exp(moves))
    starts = np.cumsum(sizes) - sizes
    lengths = np.full(-(-len(words) // SEQUENCE), SEQUENCE)
    lengths[-1] = len(words) - SEQUENCE * (len(lengths) - 1)
    inner = np.arange(1, len(words))[np.arange(1, len(words)) % SEQUENCE != 0]
    right, pairs = np.eye(k)[truth], np.zeros((k, k))
    np.add.at(pairs, (truth[inner - 1], truth[inner]), 1)
    speed = [np.zeros((n, k)), np.zeros((k, k))]
    power = [np.zeros((n, k)), np.zeros((k, k))]
    for step in range(1, STEPS + 1):
        score = np.add.reduceat(weights[flat], starts)[index]
        fit, jump = np.exp(score - score.max(axis=1, keepdims=True)), np.exp(moves)
        chance = forward_backward(fit, jump, lengths)
        # Expected moves, from the probabilities on both sides of each.
        joint = _expected_moves(fit, jump, lengths, inner)
        miss = np.stack([np.bincount(index, (right - chance)[:, j], len(distinct)) for j in range(k)], 1)
        slope = np.stack([np.bincount(flat, np.repeat(miss[:, j], sizes), n) for j in range(k)], 1)
        slopes = [slope / len(words) - SHRINK * weights / len(words), (pairs - joint) / len(words)]
        for i, (value, slope) in enumerate(zip((weights, moves), slopes)):  # Adam
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            power[i] = 0.99 * power[i] + 0.01 * slope**2
            value += RATE * (speed[i] / (1 - 0.9**step)) / (np.sqrt(power[i] / (1 - 0.99**step)) + 1e-8)
    weights[-1] = 0
    return Field(languages, numbers, weights, np.exp(moves))


def _expected_moves(fit: np.ndarray, moves: np.ndarray, lengths: np.ndarray,
                    inner: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one."""
    pad = np.ones((len(lengths) * SEQUENCE, fit.shape[1]))
    pad[:len(fit)] = fit
    table = pad.reshape(len(lengths), SEQUENCE, -1)
    ahead, back = np.empty_like(table), np.ones_like(table)
    last = np.minimum(lengths, SEQUENCE)
    for t in range(SEQUENCE):
        now = table[:, t] if t == 0 else (ahead[:, t - 1] @ moves) * table[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(SEQUENCE - 1, 0, -1):
        now = (table[:, t] * back[:, t]) @ moves.T
        back[:, t - 1] = np.where((t < last)[:, None], now / now.sum(axis=1, keepdims=True), 1.0)
    a, b = ahead.reshape(len(pad), -1)[inner - 1], (table * back).reshape(len(pad), -1)[inner]
    weight = 1 / np.einsum("ni,ij,nj->n", a, moves, b, optimize=True)
    return moves * ((a * weight[:, None]).T @ b)


class Labeller:
    """Labels the words of texts; a word's features are looked up once."""

    def __init__(self, model: Field):
        self.model, self.words = model, Numbers()
        self.fit = np.zeros((0, len(model.languages)), np.float32)

    def _learn(self, new: list[str]) -> np.ndarray:
        """How well each word fits each language."""
        numbers, none = self.model.numbers, len(self.model.numbers)
        own = [[numbers[f] for f in features(w) if f in numbers] or [none] for w in new]
        sizes = np.array(list(map(len, own)))
        score = np.add.reduceat(self.model.weights[np.concatenate(own)], np.cumsum(sizes) - sizes)
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30)).astype(np.float32)

    def _read(self, text: str) -> np.ndarray:
        """The numbers of a text's words, which take far less memory than the words."""
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.words.__getitem__, words), np.int32, len(words))

    def label(self, texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For each text with a word, in any order: its place among ``texts`` and a
        row of language probabilities for each of its words."""
        if len(self.words) > WORDS_KEPT:
            self.words, self.fit = Numbers(), self.fit[:0]
        read = [self._read(text) for text in texts]
        new = list(islice(self.words, len(self.fit), None))
        self.fit = np.concatenate([self.fit, *(self._learn(new[i:i + LEARNT_AT_ONCE])
                                               for i in range(0, len(new), LEARNT_AT_ONCE))])
        moves = self.model.moves.astype(np.float32)
        # Long texts go together, so that few steps are taken for single ones.
        order, start = sorted((i for i, x in enumerate(read) if len(x)), key=lambda i: -len(read[i])), 0
        while start < len(order):
            end, size = start, 0
            while end < len(order) and (end == start or size < WORDS_AT_ONCE):
                size += len(read[order[end]])
                end += 1
            places = order[start:end]
            lengths = np.array([len(read[i]) for i in places], np.int64)
            chance = forward_backward(self.fit[np.concatenate([read[i] for i in places])], moves, lengths)
            yield from zip(places, np.split(chance, np.cumsum(lengths)[:-1]))
            start = end


def fit_languages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> Field:
    """Train on about ``SAMPLE_TEXTS`` texts of each language of ``df``.

    The texts are picked by a hash of their id.  Rows with a null text or
    language teach nothing; without any, every text is of unknown language.
    """
    rows = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return Field([], {}, np.zeros((1, 0)), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, SAMPLE_TEXTS / n))))[F.col(lang_col)]
    picked = F.pmod(F.xxhash64(F.col(id_col), F.lit("languages")), F.lit(1_000_000)) < share * 1_000_000
    sample = sorted(tuple(r) for r in rows.where(picked).select(lang_col, text_col).collect())
    return train([text for _, text in sample], [lang for lang, _ in sample])


def text_languages(df: DataFrame, model: Field, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The language of every text, from the labels of all of its words.

    Returns ``id_col``, ``lang_pred``, ``score`` (its mean probability over the
    words) and ``switches`` (neighbouring words with different labels).  A text
    that is null or has no letter is ``und`` with a score of 0.  Rows of one id
    are labelled each.
    """
    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("body"))
    # All tasks of a Python worker share one object and what it has looked up.
    shared = df.sparkSession.sparkContext.broadcast(Labeller(model))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = shared.value
        for batch in batches:
            found: list = [(UNKNOWN, 0.0, 0)] * len(batch)
            for i, chance in labeller.label(batch["body"]) if model.languages else ():
                mean, best = chance.mean(axis=0, dtype=np.float64), chance.argmax(axis=1)
                found[i] = (model.languages[mean.argmax()], min(1.0, float(mean.max())),
                            int((best[1:] != best[:-1]).sum()))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "switches"]).assign(id=batch["id"].array)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(label, f"id {kind}, lang_pred string, score double, switches long") \
        .withColumnRenamed("id", id_col)
