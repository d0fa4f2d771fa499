"""Token-id files packed by patched frame of reference.

Texts are encoded, joined in ascending id order and cut into blocks of 128 ids.
A block stores its minimum once and every id as the difference from it, packed
at the width that holds 90% of the block's differences.  The few that are wider
keep their low bits in place; their high bits go to a list of exceptions.

A file is little-endian: the eight bytes ``PFORIDS1``; the counts of ids,
documents, blocks and exceptions as 64-bit integers; per block the minimum
(32 bits), the width (8), the first exception and the byte where its packed ids
start (64 each); per exception the place in its block (8) and the high bits
(32); per document its first id's place (64) and its id (64); the packed ids.
"""

from __future__ import annotations

import os
import re
import uuid
from codecs import charmap_decode
from functools import lru_cache
from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from claimspark.llm.byte_words import PRETOKEN, byte_symbols, read_model, special_pattern, words
from claimspark.llm.common import stored, whole_text
from claimspark.session import job_dir

MAGIC, BLOCK, PERCENTILE = b"PFORIDS1", 128, 90
FILE_TOKENS = 4_000_000  # a file ends with the document that reaches this
CHUNK_BYTES = 20_000_000  # of text encoded at once, which takes about ten times that memory


# A space before a visible character starts a pretoken, whatever comes before it.
_BLANK = r"\s\v\x1c-\x1f\x{85}\p{Z}"
_WORD_START, _OTHER_SPACE = f" ([^{_BLANK}])", f" (?:[{_BLANK}]|$)"


def _bytes_up_to(column: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)


def _offsets(column: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]


def _cut(data: pa.Buffer, offsets: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Data in pieces that end with the given numbers of its offsets."""
    cuts = pa.py_buffer(offsets[np.append(0, ends)])
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, cuts, data])


class IdEncoder:
    """Encodes texts with the tokenizers library, each distinct pretoken once.

    The library takes most of its time to cut text into pretokens.  They are cut
    here instead, and the library merges each of them.
    """

    def __init__(self, path: str):
        spec = read_model(path)
        self.library = Tokenizer.from_file(path)
        self.merger = Tokenizer(self.library.model)
        self.merger.pre_tokenizer = CharDelimiterSplit(" ")
        self.symbols = "".join(byte_symbols())
        special = special_pattern(spec)
        # Texts with special strings or with the mark put between words are encoded whole.
        self.uncut = "|".join([r"\x00", *([special.pattern] if special else [])])
        # A byte-level token has one character for each of its bytes.
        self.sizes = np.zeros(self.library.get_vocab_size(), np.int64)
        for token, i in self.library.get_vocab(with_added_tokens=False).items():
            self.sizes[i] = len(token)
        self.compared: set[str] = set()

    def _cut_otherwise(self, characters: set[str]) -> list[str]:
        """The new characters that the library and PRETOKEN class differently.

        Their Unicode versions may differ, and with them what counts as a letter.
        """
        found = []
        for c in characters - self.compared:
            probe = f"a{c}1{c} {c}a"
            spans = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(probe)]
            if spans != [m.span() for m in PRETOKEN.finditer(probe)]:
                found.append(c)
        self.compared |= characters
        return found

    def _merge(self, pretokens: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each; the bytes that the ids stand for tell where it ends."""
        text = "\0".join(pretokens.to_numpy(zero_copy_only=False))
        shown = charmap_decode(text.encode(), "strict", self.symbols)[0].replace(self.symbols[0], " ")
        ids = np.array(self.merger.encode_batch_fast([shown], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), _bytes_up_to(pretokens), "right")
        return _cut(pa.py_buffer(ids), 4 * np.arange(len(ids) + 1), ends)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text as 32-bit integers, without begin or end id."""
        whole = pc.match_substring_regex(texts, self.uncut)
        cut = pc.if_else(whole, "", texts)
        other = pc.match_substring_regex(cut, _OTHER_SPACE)
        cut = pc.if_else(
            other, pc.replace_substring_regex(pc.if_else(other, cut, ""), _WORD_START, "\0 \\1"),
            pc.replace_substring(cut, " ", "\0 "))
        parts = pc.split_pattern(cut, "\0")
        column = parts.values.dictionary_encode()
        # Words at the start of a text have no space that would part them from the word before.
        joined = pc.match_substring_regex(column.dictionary, "^" + _WORD_START).to_numpy(zero_copy_only=False)
        order = np.argsort(~joined, kind="stable")
        words = column.dictionary.take(pa.array(order))
        names = words.to_numpy(zero_copy_only=False)
        text, apart = "".join(names[:joined.sum()]), names[joined.sum():]
        if unlike := self._cut_otherwise(set(text).union(*apart)):
            self.uncut = "|".join([self.uncut, *unlike])
            return self.encode(texts)

        pretokens = pa.array([x for part in (text, *apart) for x in PRETOKEN.findall(part)],
                             pa.string()).dictionary_encode()
        ids = self._merge(pretokens.dictionary).take(pretokens.indices)
        ends = np.searchsorted(_bytes_up_to(pretokens.cast(pa.string())), _bytes_up_to(words), "right")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids = _cut(ids.buffers()[2], _offsets(ids), ends).take(pa.array(place[column.indices.to_numpy()]))
        found = _cut(ids.buffers()[2], _offsets(ids), parts.offsets.to_numpy()[1:])
        found = found.to_numpy(zero_copy_only=False).tolist()
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            all_ids = self.library.encode(texts[i].as_py(), add_special_tokens=False).ids
            found[i] = np.array(all_ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> IdEncoder:
    """One per file and Python worker."""
    return IdEncoder(path)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


class Packed(NamedTuple):
    """Blocks of ids as the file stores them."""

    minimum: np.ndarray
    width: np.ndarray
    first_exception: np.ndarray
    start: np.ndarray
    place: np.ndarray
    high: np.ndarray
    payload: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    """Pack ids; the last block is filled up with its own last id."""
    blocks = -(-len(ids) // BLOCK)
    table = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - len(ids)),
                   "edge" if len(ids) else "constant").reshape(blocks, BLOCK)
    minimum = table.min(axis=1, initial=2**32 - 1)
    table = table - minimum[:, None]
    within = -(-BLOCK * PERCENTILE // 100) - 1
    width = _bit_length(np.partition(table, within, axis=1)[:, within])
    most = ((1 << width.astype(np.uint64)) - 1).astype(np.uint32)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    start = np.cumsum(sizes) - sizes
    row, place = np.nonzero(table > most[:, None])
    high = (table[row, place].astype(np.uint64) >> width[row]).astype(np.uint32)
    payload = np.zeros(int(sizes.sum()), np.uint8)
    for w in range(1, 33):
        rows = np.flatnonzero(width == w)
        for part in np.array_split(rows, len(rows) // 4096 + 1):
            cells = np.unpackbits(table[part].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4),
                                  axis=2, count=w, bitorder="little")
            packed = np.packbits(cells.reshape(len(part), BLOCK * w), axis=1)
            payload[start[part, None] + np.arange(packed.shape[1])] = packed
    return Packed(minimum, width, np.searchsorted(row, np.arange(blocks)), start,
                  place.astype(np.uint8), high, payload)


def unpack(p: Packed, count: int) -> np.ndarray:
    """The first ``count`` ids of the packed blocks."""
    table = np.zeros((len(p.width), BLOCK), np.uint32)
    for w in range(1, 33):
        rows = np.flatnonzero(p.width == w)
        for part in np.array_split(rows, len(rows) // 4096 + 1):
            packed = p.payload[p.start[part, None] + np.arange(w * BLOCK // 8)]
            cells = np.unpackbits(packed, axis=1).reshape(len(part), BLOCK, w)
            whole = np.zeros((len(part), BLOCK, 32), np.uint8)
            whole[:, :, :w] = cells
            table[part] = np.packbits(whole.reshape(-1), bitorder="little").view("<u4").reshape(-1, BLOCK)
    row = np.repeat(np.arange(len(p.width)), np.diff(p.first_exception, append=len(p.place)))
    table[row, p.place] |= (p.high.astype(np.uint64) << p.width[row]).astype(np.uint32)
    return (table + p.minimum[:, None]).reshape(-1)[:count]


_BLOCK_KINDS = ("<u4", "u1", "<i8", "<i8")


def to_bytes(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole file."""
    p = pack(ids)
    counts = np.array([len(ids), len(doc_ids), len(p.width), len(p.place)], "<i8")
    parts = [x.astype(kind) for x, kind in zip(p[:4], _BLOCK_KINDS)]
    parts += [p.place, p.high.astype("<u4"), starts.astype("<i8"), doc_ids.astype("<i8"), p.payload]
    return MAGIC + counts.tobytes() + b"".join(x.tobytes() for x in parts)


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, first places and ids of a file."""
    if data[:8] != MAGIC:
        raise ValueError("not a packed token file")
    n_ids, n_docs, n_blocks, n_high = np.frombuffer(data, "<i8", 4, 8).tolist()
    at, parts = 40, []
    for kind, n in [*((k, n_blocks) for k in _BLOCK_KINDS), ("u1", n_high), ("<u4", n_high),
                    ("<i8", n_docs), ("<i8", n_docs)]:
        parts.append(np.frombuffer(data, kind, n, at))
        at += parts[-1].nbytes
    payload = np.frombuffer(data, np.uint8, -1, at) if at < len(data) else np.zeros(0, np.uint8)
    return parts[7], parts[6], unpack(Packed(*parts[:6], payload), n_ids)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it.

    Local URIs may have one slash after the scheme, as Hadoop writes them.
    """
    local = re.sub("^file:/*(?=/)", "", path)
    return fs.FileSystem.from_uri(local if "://" in local else "file://" + local)


def write_blocks(df: DataFrame, tokenizer: str, end_id: int, folder: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write packed files under ``folder``.

    ``folder`` is a path or URI that all executors reach.  ``end_id`` follows
    each document; a null or empty text is that id alone.  Rows with a null id
    come first and are stored with the smallest 64-bit integer; repeated ids are
    stored each.  Returns one row per file: ``path``, ``first_doc``, ``n_docs``,
    ``n_tokens`` and ``start``, the number of ids in all files before it.  A
    task that runs again writes new files; only those listed count.
    """
    smallest = -2**63
    rows = (df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(smallest)).alias("doc"),
                      whole_text(text_col).alias("body"))
            .repartitionByRange("doc").sortWithinPartitions("doc"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        store, base = _opened(folder)
        store.create_dir(base, recursive=True)
        docs: list[int] = []
        found: list[bytes] = []
        size = 0

        def close() -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.pfor"
            lengths = np.array([len(x) // 4 for x in found])
            ids = np.frombuffer(b"".join(found), "<u4")
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(to_bytes(np.array(docs), np.cumsum(lengths) - lengths, ids))
            return pd.DataFrame({"name": [name], "first_doc": [docs[0]], "last_doc": [docs[-1]],
                                 "n_docs": [len(docs)], "n_tokens": [len(ids)]})

        for batch in batches:
            bodies = pa.array(batch["body"], pa.string())
            chunk = np.cumsum(pc.binary_length(bodies).to_numpy(), dtype=np.int64) // CHUNK_BYTES
            starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
            encoded = (x for a, b in zip(starts, [*starts[1:], len(batch)])
                       for x in model.encode(bodies[a:b]))
            for doc, ids in zip(batch["doc"].tolist(), encoded):
                docs.append(doc)
                found.append(ids + end)
                size += len(found[-1])
                if size >= 4 * FILE_TOKENS:
                    yield close()
                    docs, found, size = [], [], 0
        if docs:
            yield close()

    files = stored(rows.mapInPandas(
        write, "name string, first_doc long, last_doc long, n_docs long, n_tokens long"), "files")
    before = Window.orderBy("first_doc", "last_doc", "name").rowsBetween(
        Window.unboundedPreceding, -1)
    return files.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "first_doc", "n_docs",
        "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_blocks(files: DataFrame) -> DataFrame:
    """Read packed files back: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, the document's ids as little-endian
    unsigned 32-bit integers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = _opened(path)
                with store.open_input_stream(name) as file:
                    docs, places, ids = from_bytes(file.read())
                ends = np.append(places[1:], len(ids))
                data = ids.astype("<u4").tobytes()
                for at in range(0, len(docs), 512):
                    part = slice(at, at + 512)
                    yield pd.DataFrame({
                        "doc_id": docs[part], "start": start + places[part],
                        "n_tokens": ends[part] - places[part],
                        "ids": [data[4 * a:4 * b] for a, b in zip(places[part], ends[part])]})

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("path", "start").repartition(4 * tasks)
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))


def new_folder(df: DataFrame) -> str:
    """A fresh folder for packed files on the session's shared storage."""
    return os.path.join(job_dir(df.sparkSession, "llm"), "token_blocks")
