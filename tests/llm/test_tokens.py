"""Token counts, packed ids and located pieces against the tokenizer libraries."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb
from tokenizers import Tokenizer

from claimspark.llm import batched_bpe, bpe_counts, length_buckets, piece_offsets, token_blocks
from claimspark.llm.byte_words import byte_symbols
from claimspark.llm.common import tokenizer_file

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTES)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(texts, library):
    rows = texts.select("text", bpe_counts.token_count(texts.text, BYTES).alias("n")).collect()
    assert len(rows) == texts.count()
    assert all(r.n == len(_ids(library, r.text)) for r in rows)


def test_merging_takes_the_lowest_rank_first():
    number = {"a": 1, "b": 2, "c": 3, "bc": 4, "ab": 5, "abc": 6, "ca": 7}
    merges = [("b", "c"), ("a", "b"), ("a", "bc"), ("c", "a")]
    ranks = {number[a] << 32 | number[b]: rank for rank, (a, b) in enumerate(merges)}
    results = [number[a + b] for a, b in merges]
    length = lambda text: bpe_counts.merged_length([number[x] for x in text], ranks, results)
    assert [length("abcabc"), length("ab"), length("a"), length("")] == [2, 1, 1, 0]


@pytest.mark.parametrize("ids", [[], [5], [0, 2**32 - 1] * 100, [7] * 128, list(range(300)),
                                 [1] * 120 + [2**31] * 8 + [3] * 5])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    docs, starts, back = token_blocks.from_bytes(
        token_blocks.to_bytes(np.array([3, 9]), np.array([0, len(ids)]), ids))
    assert back.tolist() == ids.tolist() and docs.tolist() == [3, 9] and starts.tolist() == [0, len(ids)]


def test_files_hold_all_ids_in_order(texts, library, tmp_path):
    files = token_blocks.write_blocks(texts, BYTES, 2, f"file:{tmp_path}/ids")
    rows = sorted(token_blocks.read_blocks(files).collect(), key=lambda r: r.start)
    wanted = sorted((r.doc_id, r.text or "") for r in texts.collect())
    start = 0
    for row, (doc, text) in zip(rows, wanted, strict=True):
        ids = np.array([*_ids(library, text), 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids) // 4)
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(ids)
        start += row.n_tokens


def test_encoding_of_random_strings(library):
    """Odd spaces, special strings, and characters of any Unicode version; made up for the test."""
    rnd, model = random.Random(4), token_blocks.IdEncoder(BYTES)
    parts = [*"aab  \n\t.,'sé日\U0001f600½\0\x1c\x85\u00a0\u3000\u180e\u0558\u088f", "<|endoftext|>", "  ", "'ll"]
    texts = ["", " ", "  a", *("".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(5000))]
    for at in range(0, len(texts), 200):
        some = texts[at:at + 200]
        found = model.encode(pa.array(some, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [_ids(library, t) for t in some]
    assert model.encode(pa.array([], pa.string())) == []


def test_library_merges_each_distinct_pretoken_once(library):
    class Recorder:
        def __init__(self, merger):
            self.merger, self.seen = merger, []

        def encode_batch_fast(self, texts, **options):
            self.seen += " ".join(texts).split(" ")
            return self.merger.encode_batch_fast(texts, **options)

    model = token_blocks.IdEncoder(BYTES)
    model.merger = Recorder(model.merger)
    texts = ["one river, two rivers. river river! river,", "a river. two"] * 50
    found = model.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [_ids(library, t) for t in texts]
    assert sorted(model.merger.seen) == sorted(["one", "a", "Ġriver", "Ġrivers", "Ġtwo", ",", ".", "!"])


def test_no_documents_make_no_files(no_texts, tmp_path):
    files = token_blocks.write_blocks(no_texts, BYTES, 2, str(tmp_path / "none"))
    assert files.count() == 0 and token_blocks.read_blocks(files).count() == 0


def test_pieces_equal_the_library_and_cover_the_source(texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = piece_offsets.encode_pieces(texts, PIECES).join(texts.select("doc_id", "text").distinct(), "doc_id")
    rows = rows.collect()
    assert len(rows) == texts.count()
    for r in rows:
        text = r.text or ""
        ids = model.encode(text, add_eos=True)
        assert r.ids == ids and r.decoded == model.decode(ids)
        spans = list(zip(r.starts, r.ends))
        assert len(spans) == len(ids) - 1
        assert not spans or (spans[0][0], spans[-1][1]) == (0, len(text.encode()))
        assert all(a[1] == b[0] or a == b for a, b in zip(spans, spans[1:]))


def test_compiled_character_map_replaces_the_longest_prefix(tmp_path):
    """The same model with the library's own compatibility map in it."""
    model = model_pb.ModelProto()
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model.normalizer_spec.ParseFromString(rules)
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    encoder = piece_offsets.OffsetEncoder(str(path))
    for text in ["ｱｲｳ ﬁne  Å é", "①② Ⅷ   ½", "  ｶﾞ ", "a　b\tc\nd", "한글 ㍿", "", " ", "plain"]:
        ids, starts, ends = encoder.encode([text])[0]
        assert ids.tolist() == encoder.library.encode(text)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all()
    ids, starts, ends = encoder.encode(["ﬁne"])[0]
    assert (starts[0], ends[-1]) == (0, 5)


def test_bucket_boundaries_have_the_least_padding():
    pick = np.random.default_rng(0)
    for _ in range(60):
        n, most = int(pick.integers(1, 8)), int(pick.integers(1, 5))
        lengths, rows = np.sort(pick.choice(50, n, replace=False) + 1), pick.integers(1, 9, n)
        found = length_buckets.best_buckets(lengths, rows, most)
        every = (sum(lengths[j - 1] * rows[i:j].sum() for i, j in zip((0, *cuts), (*cuts, n)))
                 for k in range(min(most, n)) for cuts in itertools.combinations(range(1, n), k))
        assert sum(b.longest * b.rows for b in found) == min(every)
        assert len(found) <= most and sum(b.rows for b in found) == rows.sum()


def test_batches_keep_the_budget_and_every_row(texts):
    lengths = texts.withColumn("n", texts.n_chars)
    rows = length_buckets.length_batches(lengths, "n", buckets=4, budget=1000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in texts.collect())
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.bucket
        batches.setdefault(r.batch, []).append(r.bucket)
    assert all(len(set(b)) == 1 and (len(b) == 1 or sum(b) <= 1000) for b in batches.values())


def test_no_documents_make_no_batches(no_texts):
    assert length_buckets.length_batches(no_texts, "n_chars").count() == 0


def test_long_documents_are_padded_to_the_longest_of_their_bucket(spark):
    pick = random.Random(6)
    lengths = [pick.choice([257, 1001, 1003, 5001, 70_001]) for _ in range(200)]
    rows = length_buckets.length_batches(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n long"), "n")
    assert all(r.bucket == r.n_tokens for r in rows.collect())


def test_batched_encoding_equals_the_library(texts, no_texts, library):
    found = batched_bpe.encode_and_decode(texts, BYTES).join(texts.select("doc_id", "text").distinct(), "doc_id")
    rows = found.collect()
    assert len(rows) == texts.count()
    for r in rows:
        ids = _ids(library, r.text)
        assert (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (len(ids), ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert batched_bpe.encode_and_decode(no_texts, BYTES).count() == 0


def test_batched_encoding_of_random_strings(library):
    rnd, model = random.Random(2), batched_bpe.ByteBpe(BYTES)
    parts = [*"aab  \n\t.,'sé日\U0001f600the12½", "<|endoftext|>", "  ", "'ll", "\u00a0"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(3000)] + ["a" * 3001, "ab" * 4000]
    for at in range(0, len(texts), 100):
        some = texts[at:at + 100]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in model.encode(some)] == [_ids(library, t) for t in some]
    broken = _ids(library, "日")[:1]
    assert model.decode(np.array(broken, "<u4").tobytes()) == library.decode(broken)


def test_merges_out_of_order_go_one_by_one():
    """A merge whose result is used by a merge of lower rank must not run ahead."""
    names = {**{s: i for i, s in enumerate(byte_symbols())}, "ab": 300, "aba": 301}
    merger = batched_bpe.PairMerger(names, [("ab", "a"), ("a", "b")])
    ids, at = merger.merge(b"ababab", np.array([0, 4]))
    assert not merger.in_order
    assert (ids.tolist(), at.tolist()) == ([301, ord("b"), 300], [0, 3, 4])
