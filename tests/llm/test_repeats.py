import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlelake.llm.byte_repeats import Bytes, common_prefixes, remove_repeated_bytes, sort_suffixes
from candlelake.llm.repeats import _by_anchor, merged, repeated_ranges
from candlelake.llm.word_repeats import Words, remove_repeated_words
from tests.llm.rows import documents


def brute_force(sequences, length, same_document):
    """Removed places of each sequence."""
    first, removed = {}, []
    for doc, units in enumerate(sequences):
        gone = set()
        for i in range(len(units) - length + 1):
            origin = first.setdefault(units[i : i + length], doc)
            if origin < doc or (same_document and (origin, i) in seen_again(first, units, i, length, doc)):
                gone.update(range(i, i + length))
        removed.append(gone)
    return removed


def seen_again(first, units, i, length, doc):
    """Within one document, a window repeats if the same one starts before it."""
    return {(doc, i)} if units.find(units[i : i + length]) < i else set()


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 5)))
    passage = [word() for _ in range(90)]
    texts = [None, "", "short", "x" * 700, " ".join(passage), " ".join(passage), "\n".join(passage)]
    for _ in range(30):
        a = rng.randrange(60)
        around = [word() for _ in range(rng.randrange(40))]
        own = around + passage[a : a + rng.randrange(10, 90)] + around
        if rng.random() < 0.4:
            own[rng.randrange(len(own))] = "edit"
        texts.append(" ".join(own * rng.choice((1, 1, 2))))
    return texts


@pytest.fixture(scope="module")
def whole_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    return docs, [r.text for r in docs.orderBy("doc_id").collect()]


def check_bytes(docs, texts, length):
    raw = [(t or "").encode() for t in texts]
    want = brute_force(raw, length, True)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, length).collect()}
    assert len(got) == len(raw)
    for i, text in enumerate(raw):
        assert {x for s in got[i].spans for x in range(s.start, s.end)} == want[i], i
        assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(text) if j not in want[i])


def check_words(docs, texts, length):
    words = [tuple((t or "").encode().split()) for t in texts]
    want = brute_force(words, length, False)
    got = {r.doc_id: r for r in remove_repeated_words(docs, length).collect()}
    assert len(got) == len(words)
    for i, own in enumerate(words):
        assert {x for s in got[i].spans for x in range(s.start, s.end)} == want[i], i
        assert got[i].kept.encode() == b" ".join(w for j, w in enumerate(own) if j not in want[i])


def test_bytes_match_brute_force(spark, whole_table):
    check_bytes(documents(spark, corpus()), corpus(), 40)
    check_bytes(*whole_table, 100)


def test_words_match_brute_force(spark, whole_table):
    check_words(documents(spark, corpus()), corpus(), 12)
    check_words(*whole_table, 50)


@pytest.mark.parametrize("units, sharing, gather", [(Bytes(40), 3, 4 << 20), (Bytes(40), 5000, 300), (Words(12), 3, 300)])
def test_anchors_divided_among_tasks_and_batches(spark, units, sharing, gather):
    units.sharing, units.gather = sharing, gather
    texts = [(t or "").encode() for t in corpus()]
    sequences = texts if units.same_document else [tuple(t.split()) for t in texts]
    want = brute_force(sequences, units.length, units.same_document)
    docs = documents(spark, corpus()).select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    got = {r.doc_id: r for r in repeated_ranges(docs, units).collect()}
    for i, own in enumerate(sequences):
        if i in got and got[i].whole:
            assert own in sequences[:i]
        else:
            assert {x for a, b in merged(got[i].ranges if i in got else None) for x in range(a, b)} == want[i], i


def test_one_anchor_never_gathers_without_bound():
    names = ["key", "part", "doc_id", "start", "passage"]
    batch = pa.RecordBatch.from_pydict(dict(zip(names, ([7] * 500, [0] * 500, list(range(500)), [0] * 500, [b"x" * 100] * 500))))
    gathered = list(_by_anchor(iter([batch]), 1000))
    assert sum(len(g[0]) for g in gathered) == 500 and max(len(g[0]) for g in gathered) <= 21
    assert all(g[3].all() for g in gathered)


def test_a_row_that_occurs_twice_is_no_copy_of_itself(spark):
    rng = random.Random(4)
    text = "".join(rng.choice("abcdef ") for _ in range(314))
    words = " ".join(f"w{i}" for i in range(70))
    rows = [(1, text), (1, text), (2, "before " + text[50:250] + " after"), (3, words), (3, words), (4, "x " + words)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lambda found: sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in found.collect())
    assert cut(remove_repeated_bytes(df))[:3] == [(1, []), (1, []), (2, [(7, 207)])]
    assert cut(remove_repeated_words(df))[3:] == [(3, []), (3, []), (4, [(1, 71)])]


def test_empty_tables(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
    assert remove_repeated_words(documents(spark, [])).count() == 0


@given(st.lists(st.sampled_from([b"a", b"b", b"ab", b"\xff", b"aaaaaaaaaa", b"c"]), max_size=60))
@settings(max_examples=200, deadline=None)
def test_suffixes_and_common_prefixes(parts):
    raw = b"".join(parts) + b"\xff"
    order = sort_suffixes(np.frombuffer(raw, np.uint8), 24)
    assert sorted(order.tolist()) == list(range(len(raw)))
    heads = [raw[i : i + 24] for i in order.tolist()]
    assert heads == sorted(heads)
    shared = common_prefixes(np.frombuffer(raw, np.uint8), order, 24).tolist()
    for i in range(1, len(order)):
        a, b = heads[i - 1].ljust(24, b"\0"), heads[i].ljust(24, b"\0")
        assert shared[i] == next((j for j in range(24) if a[j] != b[j]), 24)
