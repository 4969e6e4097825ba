"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

For some texts at a time, each tokenizer's tokens and the bytes that they cover form a
sparse matrix. The product of one matrix with the other's transpose holds every pair of
tokens that share bytes. Pairs that end at the same byte are links; they cut a text into
the smallest groups of tokens that both tokenizers spell alike.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.byte_bpe import SPLIT_PATTERN, PieceEncoder
from candlelake.llm.common import parts_by_bytes, read_documents, stored, text_or_empty
from candlelake.llm.sparse import Incidence, product, row_terms

_SPACE = "▁"  # how the piece model writes a space


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level vocabulary entry: visible Latin-1 characters stand for themselves, others for the rest in order."""
    return bytes(_byte_level_characters()[c] for c in token)


@lru_cache(maxsize=1)
def _byte_level_characters() -> dict[str, int]:
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _token_bytes(ends: np.ndarray) -> Incidence:
    """Tokens by the bytes they cover, from where each token ends."""
    return Incidence(np.append(0, ends), np.arange(ends[-1]), int(ends[-1]))


def _membership(groups: np.ndarray) -> Incidence:
    """Tokens by the group they are in."""
    return Incidence(np.arange(len(groups) + 1), groups, int(groups[-1]) + 1)


class Aligner:
    """Two tokenizers and the bytes of their tokens; A gets each text after a space, which B adds itself."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer = Tokenizer.from_file(byte_level_path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        ids = lambda pieces: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.encode_a = PieceEncoder(SPLIT_PATTERN, ids).encode
        special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
        entries = sorted((i, token) for token, i in tokenizer.get_vocab().items())
        self.a_bytes = [token.encode() if i in special else byte_level_bytes(token) for i, token in entries]
        self.model = SentencePieceProcessor(model_file=piece_path)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        # every id as text, with what follows it: inside its part of a group, or at the part's end
        self.names = [f"{i}{mark}" for n, marks in ((len(entries), ",|"), (len(self.b_bytes), ",;")) for i in range(n) for mark in marks]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids by both tokenizers; None where a text is empty or a tokenizer doesn't give back its bytes.

        A byte-level tokenizer may drop bytes but has no way to alter them, so A's are counted.
        """
        found: list[tuple[np.ndarray, np.ndarray] | None] = []
        spaced = [" " + t for t in texts]
        for text, packed, b in zip(spaced, self.encode_a(spaced), self.model.encode(texts, num_threads=1), strict=True):
            a = np.frombuffer(packed, "<u4")
            raw = text.encode()
            same = len(raw) > 1 and self.a_sizes[a].sum() == len(raw) and b"".join(map(self.b_bytes.__getitem__, b)) == raw
            found.append((a, np.array(b, np.uint32)) if same else None)
        return found

    def align(self, texts: list[str]) -> dict[str, list]:
        """The columns of ``aligned_tokens`` for some texts."""
        coded = self.encode(texts)
        out: dict[str, list] = {"n_a": [], "n_b": [], "n_overlaps": [], "n_shared": [], "groups": [], "linked": []}
        kept = [pair for pair in coded if pair]
        if kept:
            a, b = (np.concatenate([pair[i] for pair in kept]) for i in (0, 1))
            a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            a_stops, b_stops = (np.cumsum([len(pair[i]) for pair in kept]) for i in (0, 1))
            rows, columns, _ = product(_token_bytes(a_ends), _token_bytes(b_ends).transposed())
            together = a_ends[rows] == b_ends[columns]
            linked = np.stack([a[rows[together]], b[columns[together]]], axis=1)
            cuts = a_ends[rows[together]]
            a_groups, b_groups = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
            shared = np.cumsum(row_terms(_membership(a_groups), _membership(b_groups).transposed()))
            ids = np.concatenate([2 * a + np.append(np.diff(a_groups) > 0, True), 2 * (b + len(self.a_bytes)) + np.append(np.diff(b_groups) > 0, True)])
            names = ids[np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")].tolist()
            link_stops, overlap_stops = np.searchsorted(cuts, a_ends[a_stops - 1], "right"), np.searchsorted(rows, a_stops)
            stops = zip(*(x.tolist() for x in (a_stops, b_stops, overlap_stops, shared[a_stops - 1], link_stops)), strict=True)
        before = (0, 0, 0, 0, 0)
        for pair in coded:
            stop = next(stops) if pair else before
            numbers = [y - x for x, y in zip(before, stop, strict=True)]
            spelled = "".join(map(self.names.__getitem__, names[before[0] + before[1] : stop[0] + stop[1]]))[:-1] if pair else ""
            values = (*numbers[:4], spelled, linked[before[4] : stop[4]].tobytes() if pair else b"")
            for column, value in zip(out.values(), values, strict=True):
                column.append(value)
            before = stop
        return out


@lru_cache(maxsize=1)
def _aligner(byte_level_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_level_path, piece_path)


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_overlaps, n_shared, groups, linked`` for every row.

    ``n_a`` and ``n_b`` count the tokens, ``n_overlaps`` the pairs that share bytes and
    ``n_shared`` those within one group. ``groups`` spells the groups as ``a1,a2|b1;a3|b2``.
    ``linked`` packs the two ids of each pair that ends together. A text that is NULL or
    empty, or that a tokenizer alters, has no tokens. Rows are independent of each other.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_path, piece_path)
        for batch in batches:
            for part in parts_by_bytes(batch, 1, 1 << 20):
                found = aligner.align(part[1].to_pylist())
                kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
                columns = [part[0], *(pa.array(x, kind) for x, kind in zip(found.values(), kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *found])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("body"))
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, n_overlaps long, n_shared long, groups string, linked binary")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, links``: how often each pair of ids is linked; a pair is ``a * 2**32 + b``.

    The shorter token of a linked pair is the end of the longer one. So there are never
    more rows than the tokens of both vocabularies have bytes, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts_by_bytes(batch, 0)):
            pairs, links = np.unique(_pairs(part["linked"]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])

    return aligned.select("linked").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def _pairs(linked: pa.Array) -> np.ndarray:
    both = np.frombuffer(b"".join(linked.to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
    return (both[:, 0] << 32) | both[:, 1]


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``linked`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` is small by its nature (see ``link_counts``) and goes to every task. A link is
    among the best if no other pair with its second id is linked more often.
    """
    table = counts.orderBy("pair").toArrow()
    pairs, links = (table[c].to_numpy().astype(np.int64) for c in ("pair", "links"))
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, links)
    best = links == highest[pairs & 0xFFFFFFFF]
    kept = [c for c in aligned.columns if c != "linked"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts_by_bytes(batch, batch.schema.get_field_index("linked"))):
            sizes = np.array([len(x) // 8 for x in part["linked"].to_pylist()], np.int64)
            at = np.searchsorted(pairs, _pairs(part["linked"]))
            stops = np.cumsum(sizes)
            sums = (np.append(0, np.cumsum(x[at])) for x in (best, links))
            rated = [sizes, *(total[stops] - total[stops - sizes] for total in sums)]
            columns = [*(part[c] for c in kept), *(pa.array(x, pa.int64()) for x in rated)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "linked")
    return aligned.mapInArrow(rate, f"{fields}, n_links long, n_best long, count_sum long")


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut all documents: tokens, groups, links and how usual the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(read_documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = (F.octet_length("linked") / 8).cast("long")  # each group ends in one link
    aligned = aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), "n_overlaps", "n_shared", digest.alias("groups_sha256"), "linked")
    aligned = stored(aligned, "aligned-tokens")
    rated = rate_links(aligned, link_counts(aligned))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps", "n_shared")
