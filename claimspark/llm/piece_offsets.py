"""SentencePiece BPE encoding that keeps each piece's place in the source.

Text is first normalised: at every position the longest prefix known to the
model's compiled character map is replaced, and the source byte at which each
normalised character begins is recorded.  The library then encodes the
normalised words, each distinct one once, and the recorded bytes give every
piece's span in the source.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb

from claimspark.llm.common import whole_text

SPACE = "▁"  # stands for a space inside pieces
WORDS_KEPT = 800_000  # per Python worker, about 250 bytes each


class CharacterMap:
    """Longest-prefix lookups in a compiled character map.

    The map is a byte count, a double-array trie of that size in 32-bit units,
    and the replacements, each ended by a zero byte.
    """

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size:]
        firsts = [c for c in map(chr, range(0x110000)) if not 0xD800 <= ord(c) < 0xE000
                  and self._known(c.encode()[:1])] if blob else []
        self.starts = re.compile("[" + re.escape("".join(firsts)) + "]") if firsts else None

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _known(self, first: bytes) -> bool:
        node = self._offset(self.units[0]) ^ first[0]
        return self.units[node] & 0x800000FF == first[0]

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Bytes matched at ``at`` and their replacement; None without a match."""
        node, found = self._offset(self.units[0]), None
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= self._offset(unit)
            if unit & 0x100:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        start = found[1]
        return found[0], self.texts[start:self.texts.index(b"\0", start)].decode()


class Aligned(NamedTuple):
    """A normalised text and the source byte where each of its characters begins."""

    text: str
    origin: np.ndarray  # one more than characters: the last is the source's length


def byte_starts(text: str) -> np.ndarray:
    """Byte offset of every character and the total, in UTF-8."""
    if text.isascii():
        return np.arange(len(text) + 1, dtype=np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    return np.concatenate([[0], np.cumsum(width)])


class OffsetEncoder:
    """Encodes texts as the model does and projects the pieces on the source."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            blob = file.read()
        model = model_pb.ModelProto()
        model.ParseFromString(blob)
        kinds = model_pb.ModelProto.SentencePiece
        self.rule = model_pb.NormalizerSpec()
        self.rule.CopyFrom(model.normalizer_spec)
        own = {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE, kinds.UNUSED}
        if (model.trainer_spec.model_type != model_pb.TrainerSpec.BPE
                or model.trainer_spec.treat_whitespace_as_suffix or not self.rule.escape_whitespaces
                or {p.type for p in model.pieces} - own - {0}):
            raise ValueError(f"{path} is not a plain BPE model")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=blob)
        self.map = CharacterMap(self.rule.precompiled_charsmap)
        self.end = self.library.eos_id()
        # Characters that each id stands for.  A character spelled in bytes
        # counts at its first byte.
        self.lengths = np.array([len(p.piece) if p.type != kinds.BYTE
                                 else int(p.piece[3:5], 16) & 0xC0 != 0x80
                                 for p in model.pieces], np.int64)
        self.words_apart = not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        self.words: dict[str, bytes] = {}
        # The same pieces for text that is normalised already.
        model.normalizer_spec.CopyFrom(model_pb.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalise(self, text: str) -> Aligned:
        """Replace by longest prefix, then treat spaces as the model asks for."""
        origin = byte_starts(text)
        if self.map.starts and self.map.starts.search(text):
            text, origin = self._mapped(text, origin)
        if self.rule.remove_extra_whitespaces:
            keep = [m.span() for m in re.finditer(r"[^ ]+(?: (?=[^ ]))?| (?=[^ ])", text.lstrip(" "))]
            lead = len(text) - len(text.lstrip(" "))
            at = np.concatenate([np.arange(a, b) for a, b in keep] or [[]]).astype(int) + lead
            text, origin = "".join(text[i] for i in at), np.append(origin[at], origin[-1])
        text = text.replace(" ", SPACE)
        if self.rule.add_dummy_prefix and text:
            text, origin = SPACE + text, np.concatenate([origin[:1], origin])
        return Aligned(text, origin)

    def _mapped(self, text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        source, parts, origin, i = text.encode(), [], [], 0
        while i < len(text):
            hit = self.map.starts.search(text, i)
            j = hit.start() if hit else len(text)
            parts.append(text[i:j])
            origin.append(starts[i:j])
            if not hit:
                break
            match = self.map.longest(source, int(starts[j]))
            if match:
                parts.append(match[1])
                origin.append(np.full(len(match[1]), starts[j]))
                i = int(np.searchsorted(starts, starts[j] + match[0]))
            else:
                parts.append(text[j])
                origin.append(starts[j:j + 1])
                i = j + 1
        return "".join(parts), np.concatenate([*origin, starts[-1:]])

    def _cut(self, text: str) -> list[str]:
        """Parts that no piece reaches across, without the space sign before them.

        A part that has none before it is marked by a blank, which normalised
        text doesn't hold.
        """
        if self.words_apart and text[:1] == SPACE and SPACE * 2 not in text:
            return text[1:].split(SPACE)
        parts = re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text) if self.words_apart else [text]
        return [part[1:] if part[:1] == SPACE else " " + part for part in parts]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: ids and the source bytes [start, end) of each; no begin or end id.

        The pieces of one character that is spelled in bytes all have its span.
        """
        normal = [self.normalise(text) for text in texts]
        parts = [self._cut(x.text) for x in normal]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = list(set().union(*parts).difference(self.words))
        spelled = [word[1:] if word[:1] == " " else SPACE + word for word in new]
        for word, ids in zip(new, self.merger.encode(spelled, num_threads=1)):
            self.words[word] = struct.pack(f"<{len(ids)}i", *ids)
        found = []
        for (_, origin), words in zip(normal, parts):
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")
            lengths = self.lengths[ids]
            ends = np.cumsum(lengths)
            starts = ends - np.maximum(lengths, 1)
            found.append((ids, origin[starts].astype(np.int32), origin[ends].astype(np.int32)))
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> OffsetEncoder:
    """One per file and Python worker, with what it has looked up."""
    return OffsetEncoder(path)

ENCODED = ("ids array<int>, starts array<int>, ends array<int>, decoded string")


def encode_pieces(df: DataFrame, path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode, locate and decode every text with the model file at ``path``.

    Returns ``id_col``, ``ids`` (with the end id), ``starts`` and ``ends`` (the
    UTF-8 bytes of the source that each id but the last stands for) and
    ``decoded``, the text that the ids give back.  Null texts count as empty;
    rows that repeat are encoded each; other columns are left out.
    """
    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("source"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found = model.encode(part["source"].tolist())
                ids = [np.append(x[0], np.int32(model.end)) for x in found]
                yield pd.DataFrame({
                    "id": part["id"].array, "ids": ids, "starts": [x[1] for x in found],
                    "ends": [x[2] for x in found],
                    "decoded": [model.library.decode(x.tolist()) for x in ids]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, {ENCODED}").withColumnRenamed("id", id_col)
