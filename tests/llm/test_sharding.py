import zlib
from collections import defaultdict

import pytest

from candlelake.llm.sharding import shard_documents
from tests.llm.rows import documents


def loads(rows):
    total = defaultdict(int)
    for r in rows:
        total[r.shard] += r.size
    return total


@pytest.mark.parametrize("texts", [
    [None, "", "x"],
    [f"{i} " * (i % 37 + 1) for i in range(600)],
    ["copy " * 20] * 300 + [f"text {i} " * 10 for i in range(600)],
])
def test_rows_sizes_and_slots(spark, texts):
    rows = shard_documents(documents(spark, texts), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body)) and 0 <= r.shard < 4
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_keep_copies_together(spark, sf_medium):
    rows = shard_documents(spark.read.parquet(f"{sf_medium}/documents.parquet")).collect()
    total = loads(rows)
    assert len(total) == 16 and max(total.values()) < 1.02 * min(total.values())
    places = defaultdict(set)
    for r in rows:
        places[r.size, r.text_crc32].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_copies_that_outweigh_a_shard_are_spread(spark):
    rows = shard_documents(documents(spark, ["same text"] * 4000), shards=4).collect()
    total = loads(rows)
    assert len(total) == 4 and max(total.values()) < 1.25 * min(total.values())


def test_empty_table(spark):
    assert shard_documents(documents(spark, [])).count() == 0
