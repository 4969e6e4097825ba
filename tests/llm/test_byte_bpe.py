import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm.byte_bpe import SPLIT_PATTERN, Merger, PieceEncoder, default_ranks_path, encode_and_decode, encode_column, read_ranks, token_round_trip
from tests.llm.rows import by_id, documents

tiktoken = pytest.importorskip("tiktoken")
if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

TEXTS = [
    "It's  a test,\n\n  isn't it? 12345 \t", None, "", " ", "naïve café 漢字 🙂🙂 ​ x", "a" * 5000, "ab" * 3000 + "  ",
    "<|endoftext|>", "the thethethe " * 400, "''''s've", "\r\n \r\n x\x00y",
]


@pytest.fixture(scope="module")
def plain():
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks_path()), special_tokens={})


def test_ids_match_tiktoken_and_decode_to_the_text(spark, plain):
    got = by_id(encode_and_decode(documents(spark, TEXTS), default_ranks_path()))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        assert bytes(got[i].token_ids) == b"".join(t.to_bytes(4, "little") for t in ids)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_same_rank_pairs_merge_from_the_left():
    merger = Merger({b"a": 0, b"b": 1, b"aa": 2, b"aab": 3, b"c": 4})
    unpack = lambda packed: np.frombuffer(packed, "<u4").tolist()
    for one_by_one in (False, True):
        got = merger.merge([b"aaaaab", b"caac", b"c"], one_by_one)
        assert [unpack(x) for x in got] == [[2, 2, 0, 1], [4, 2, 4], [4]]


def test_a_merge_that_opens_a_lower_rank():
    # "abc" has a lower rank than "ab", which must form first here: after one merge, "abc" comes before the next "ab"
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"ab": 5, b"abc": 4, b"cab": 3}
    own = tiktoken.Encoding("own", pat_str=".+", mergeable_ranks=ranks | {bytes([i]): 10 + i for i in range(256) if i not in b"abc"}, special_tokens={})
    texts = ["abcab", "ababcabc", "cabcabab", "abcabcabcab"]
    got = Merger(dict(own._mergeable_ranks)).merge([t.encode() for t in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [own.encode_ordinary(t) for t in texts]


@given(st.lists(st.text("abeht ", min_size=1, max_size=60), min_size=1, max_size=20))
@settings(max_examples=60, deadline=None)
def test_random_pieces_match_tiktoken(plain, texts):
    merger = _merger()
    whole = [t.encode() for t in texts if t.encode() not in merger.ranks]
    if whole:
        got = merger.merge(whole)
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain._encode_single_piece(t) for t in whole]


@lru_cache
def _merger():
    return Merger(read_ranks(default_ranks_path()))


def test_empty_table(spark):
    assert encode_and_decode(documents(spark, []), default_ranks_path()).count() == 0


def test_whole_table_matches_tiktoken(spark, plain, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = by_id(encode_and_decode(docs, default_ranks_path()))
    for row in docs.collect():
        ids = plain.encode_ordinary(row.text)
        assert bytes(got[row.doc_id].token_ids) == b"".join(t.to_bytes(4, "little") for t in ids)


def test_long_texts_are_split_bit_by_bit(plain):
    encoder = PieceEncoder(SPLIT_PATTERN, lambda pieces: _merger().encode([p.encode() for p in pieces]))
    encoder.LONG, encoder.AT_ONCE, encoder.LIMIT = 50, 7, 20
    texts = ["short one", "it's a  text of\n\n many words, " * 40, "", "another " * 30, "short one"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [plain.encode_ordinary(t) for t in texts]


def test_round_trip_report(spark, plain, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    for row in token_round_trip(spark, sf_small).collect():
        text = texts.pop(row.doc_id)
        ids = np.array(plain.encode_ordinary(text), "<u4")
        assert tuple(row)[1:] == (len(ids), digest(ids.tobytes()), digest(text.encode()))
    assert not texts


def test_ids_leave_the_worker_in_small_parts(spark):
    texts = pa.array(["some words " * 20_000] * 40 + [None])  # 9 MB
    parts = list(encode_column(default_ranks_path()).func(iter([texts])))
    assert len(parts) > 3 and sum(map(len, parts)) == 41 and parts[-1][-1].as_py() == b""
