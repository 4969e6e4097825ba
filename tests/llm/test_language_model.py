import math
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlelake.llm import language_model
from candlelake.llm.language_model import score_texts, text_scores
from tests.llm.rows import documents


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def brute_force(texts, training, order, prior):
    """Every text's figures straight from the formulas, by dictionaries of n-grams."""
    counts = Counter()
    for text, learn in zip(texts, training, strict=True):
        words = tokens_of(text) if learn else []
        counts.update(tuple(words[i : i + k]) for k in range(1, order + 1) for i in range(len(words) - k + 1))
    n = sum(c for gram, c in counts.items() if len(gram) == 1)
    size = n + sum(len(gram) == 1 for gram in counts) + 1

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / size
        return (counts[gram] + prior * probability(gram[1:])) / (counts[gram[:-1]] + prior)

    rows = []
    for i, text in enumerate(texts):
        words = tokens_of(text)
        base = sum(math.log10((counts[w,] + 1) / size) for w in words)
        score = sum(math.log10(probability(tuple(words[max(0, j - order + 1) : j + 1]))) for j in range(len(words)))
        rows.append((i, len(words), sum(counts[w,] > 0 for w in words), n, pytest.approx(base), pytest.approx(score)))
    return rows


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    words = ["the", "The", "cat", "sat", "on", "mat", "é", "x-1"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " \n", "the cat sat on the mat", "the cat sat on the mat", "never seen words the cat", "the " * 3000]
    training = [i % 3 != 1 for i in range(len(texts))]
    df = documents(spark, texts).repartition(3)
    got = score_texts(df, F.col("doc_id") % 3 != 1, order=order, prior=2.5)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, training, order, 2.5)


def test_many_shards_and_ranges_give_the_same(spark, monkeypatch, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60)
    whole = sorted(map(tuple, score_texts(docs, F.lit(True)).collect()))
    monkeypatch.setattr(language_model, "RANGE_KEYS", 2000)
    assert sorted(map(tuple, score_texts(docs.repartition(7), F.lit(True)).collect())) == [
        (*row[:4], pytest.approx(row[4]), pytest.approx(row[5])) for row in whole
    ]


def test_nothing_to_learn_from(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
    unseen = score_texts(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert sorted(map(tuple, unseen)) == [(0, 3, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0)]


def test_scores_of_the_documents_table(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = text_scores(spark, sf_small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    learned = Counter(w for r in rows if not r.held_out for w in tokens_of(texts[r.doc_id]))
    assert {r.train_tokens for r in rows} == {sum(learned.values())}
    size = sum(learned.values()) + len(learned) + 1
    for r in rows:
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / size) for w in tokens_of(texts[r.doc_id])))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)  # word order helps on new texts


def test_a_task_needs_little_memory_for_its_shards(monkeypatch):
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(1000)) for _ in range(2000)]  # 14 MB
    rows = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([True] * 2000), pa.array(texts)], names=["doc_id", "training", "body"])
    shards = list(language_model._deal(iter([rows])))
    tracemalloc.start()
    for _ in language_model._requests(2, 3)(iter(shards)):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 150e6
