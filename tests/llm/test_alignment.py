import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from candlelake.llm.alignment import aligned_tokens, byte_level_bytes, link_counts, rate_links, token_alignment
from candlelake.llm.sparse import Incidence, product, row_terms
from tests.llm.rows import by_id, documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def brute_force(texts):
    """Groups and linked pairs of each text, found offset by offset with the libraries themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        ends = []
        for ids, spell in ((a, lambda i: byte_level_bytes(a_model.id_to_token(i))), (b, b_bytes)):
            tokens = [spell(i) for i in ids]
            same = b"".join(tokens) == (" " + (text or "")).encode()
            ends.append({sum(map(len, tokens[: i + 1])): i for i in range(len(tokens))} if same else None)
        if not text or None in ends:
            rows.append(([], [], "", []))
            continue
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, links, i, j = [], [], 0, 0
        for cut in cuts:
            end_a, end_b = ends[0][cut] + 1, ends[1][cut] + 1
            groups.append(",".join(map(str, a[i:end_a])) + "|" + ",".join(map(str, b[j:end_b])))
            links.append((a[end_a - 1], b[end_b - 1]))
            i, j = end_a, end_b
        rows.append((a, b, ";".join(groups), links))
    return rows


def expected(texts):
    rows = brute_force(texts)
    counts = Counter(link for *_, links in rows for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, groups, links in rows
    ]


def test_groups_and_links_match_brute_force(spark):
    texts = [
        None, "", " ", "a", "Hello world, hello word!", "two  spaces\n\nand lines\t\ttabs", "naïve café 東京 🙂", "<|endoftext|> <s> </s>",
        "already ▁ marked", "unbelievable " * 2000, "=" * 5000, "Hello world, hello word!", "\0 nul", "0123456789" * 30,
    ]
    aligned = aligned_tokens(documents(spark, texts).repartition(2), *PATHS)
    got, whole = by_id(aligned), brute_force(texts)
    for i, (a, b, groups, links) in enumerate(whole):
        row = got[i]
        assert (row.n_a, row.n_b, row.groups) == (len(a), len(b), groups)
        assert [tuple(x) for x in np.frombuffer(row.linked, np.uint32).reshape(-1, 2).tolist()] == links
        assert row.n_shared == sum(len(x.split(",")) * len(y.split(",")) for x, y in (g.split("|") for g in groups.split(";") if g))
        assert row.n_overlaps == len(a) + len(b) - len(links)
    rated = by_id(rate_links(aligned, link_counts(aligned)))
    assert [(rated[i].n_links, rated[i].n_best, rated[i].count_sum) for i in range(len(texts))] == [x[3:6] for x in expected(texts)]


def test_empty_table(spark):
    aligned = aligned_tokens(documents(spark, []), *PATHS)
    assert rate_links(aligned, link_counts(aligned)).collect() == []


def test_alignment_of_the_documents_table(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:8] for r in token_alignment(spark, sf_small).collect()}
    assert got == dict(zip(texts, expected(texts.values()), strict=True))


@pytest.mark.parametrize("density", [0.0, 0.1, 0.6])
def test_products_match_dense_matrices(density):
    rng = np.random.default_rng(2)
    dense = [rng.random(shape) < density for shape in ((7, 9), (5, 9))]
    left, right = (Incidence(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1]) for m in dense)
    rows, columns, values = product(left, right.transposed())
    result = np.zeros((7, 5), int)
    result[rows, columns] = values
    whole = dense[0].astype(int) @ dense[1].T.astype(int)
    assert (result == whole).all() and (row_terms(left, right.transposed()) == whole.sum(axis=1)).all()
