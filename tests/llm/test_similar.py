import random

import numpy as np
import pytest

from candlelake.llm.components import components
from candlelake.llm.similar import similar_groups
from candlelake.llm.words import WordHasher
from tests.llm.rows import documents


def brute_force(texts, length, percent):
    """Shingle counts, and the smallest id that each text reaches by links."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, length, percent):
    rng = random.Random(3)
    texts = [None, "", " \t", "One two", "one\ntwo", "one two three", "É a b c d", "é a b c d", "word " * 9000]
    for size in (6, 25, 60, 130, 131, 300):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(0, 1 + size // 30)) for _ in range(12)]
        texts += [" ".join(base + [f"tail{i}" for i in range(rng.randrange(size // 6 + 1))]) for _ in range(3)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [passage + " " + " ".join(f"x{i}-{j}" for j in range(40)) for i in range(12)]
    rng.shuffle(texts)
    got = similar_groups(documents(spark, texts), length, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, length, percent)


def test_whole_table_matches_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert sorted(map(tuple, similar_groups(docs, 4, 85).collect())) == brute_force(texts, 4, 85)


def test_empty_table(spark):
    assert similar_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(7, 5)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {i: 10 for i in range(10, 41)} | {5: 5, 7: 5}


def test_word_hashes_follow_words():
    hashes = WordHasher(lower=True).hashes(["Ab cd\nab".encode(), b"", b" CD ", "É é".encode()])
    assert [len(h) for h in hashes] == [3, 0, 1, 2]
    assert hashes[0][0] == hashes[0][2] and hashes[0][1] == hashes[2][0] and len(np.unique(np.concatenate(hashes))) == 4


def test_repeated_and_missing_ids(spark):
    words = [f"w{i}" for i in range(100)]
    base, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(f"o{i}" for i in range(100))
    rows = [(1, base), (1, base), (2, near), (3, other), (3, near), (4, other), (None, base), (None, "alone")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [
        (0, 1, None), (0, 96, 1), (1, 96, 1), (1, 96, 1), (2, 97, 1), (3, 96, 1), (3, 97, 1), (4, 96, 1)
    ]


def test_keys_with_the_same_documents_count_once(spark):
    """Two disjoint groups of near copies, each sharing dozens of keys, stay two groups."""
    rng = random.Random(8)
    bases = [[f"{b}{i}" for i in range(200)] for b in "xy"]
    texts = [edited(rng, bases[i % 2], 2) for i in range(40)]
    assert sorted(map(tuple, similar_groups(documents(spark, texts)).collect())) == brute_force(texts, 5, 80)
