import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm.token_files import compress, read_tokens, write_tokens
from tests.llm.rows import documents

tokenizers = pytest.importorskip("tokenizers")

TEXTS = ["b b b b b " * 300, None, "", "It's \n\n  x!! <|endoftext|>", "naïve 漢字 🙂", "the cat sat on the mat. " * 2000, "!", "b b b"]


@given(st.lists(st.integers(0, 5), max_size=600), st.integers(1, 30))
@settings(max_examples=80, deadline=None)
def test_round_trip_and_random_access(ids, times):
    ids = np.array(ids * times, np.uint32)
    grammar = compress(ids, least=4)
    assert (grammar.expand() == ids).all()
    for start, end in ((0, 1), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids) + 5)):
        assert (grammar.expand(max(start, 0), end) == ids[max(start, 0) : end]).all()


def test_lengths_are_those_of_the_expanded_rules():
    grammar = compress(np.tile(np.arange(1, 50, dtype=np.uint32), 400))
    assert len(grammar.rules) == len(grammar.lengths) > 0
    for i, length in enumerate(grammar.lengths.tolist()):
        symbols = [grammar.first + i]
        while any(x >= grammar.first for x in symbols):
            symbols = [y for x in symbols for y in (grammar.rules[x - grammar.first].tolist() if x >= grammar.first else [x])]
        assert len(symbols) == length


def test_repeated_text_shrinks():
    ids = np.tile(np.arange(1, 200, dtype=np.uint32), 500)
    assert len(compress(ids).sequence) < len(ids) / 50


def check(spark, docs, path, **options):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    write_tokens(docs, path, tokenizer_path, **options)
    got = sorted(read_tokens(spark, path).collect())
    start = 0
    for row, doc in zip(got, sorted(docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_files_hold_what_the_library_encodes(spark, tmp_path, sf_small):
    check(spark, documents(spark, TEXTS), str(tmp_path / "odd"), shard_tokens=50)
    check(spark, documents(spark, []), str(tmp_path / "empty"))
    check(spark, spark.read.parquet(f"{sf_small}/documents.parquet"), str(tmp_path / "all"), shard_tokens=20_000)
