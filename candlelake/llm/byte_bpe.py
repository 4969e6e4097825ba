"""Byte-level BPE encoding and decoding by a rank file.

A text is split into pre-tokens by the vocabulary's pattern. The distinct ones of a
batch are merged together in one linked list: pairs wait in buckets by merge rank,
and the first bit set in a two-level bitmap over the ranks gives the next bucket. So
a pre-token of any length takes time in proportion to its merges.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import parts_by_bytes, read_documents, text_or_empty, texts_by_bytes

#: Splits text into pre-tokens, as the vocabulary's publisher states it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD = 256  # ranks per bitmap word


class RankQueue:
    """Positions in buckets by merge rank; a bitmap over the ranks gives the lowest one in use."""

    def __init__(self, n_ranks: int):
        self.words = [0] * (n_ranks // _WORD + 1)
        self.summary = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()] if len(ranks) else []
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*cuts.tolist(), len(ranks)], strict=False):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            self.words[rank // _WORD] |= 1 << rank % _WORD
            self.summary |= 1 << rank // _WORD

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with all its positions from left to right, or None when nothing is left."""
        if not self.summary:
            return None
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merger:
    """Merges many pre-tokens at once: all their parts lie in one linked list, with a gap after each pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        # every way to join two tokens into a third
        joins = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(joins), np.int64)
        self.pair_ranks = np.array([joins[x] for x in self.pairs.tolist()], np.int32)

    def _rate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1."""
        if not len(self.pairs):
            return np.full(len(left), -1, np.int32)
        code = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where((self.pairs[at] == code) & (left >= 0) & (right >= 0), self.pair_ranks[at], np.int32(-1))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each pre-token; one that is itself a token keeps that id unmerged."""
        found = [self.ranks.get(p) for p in pieces]
        merged = iter(self.merge(rest)) if (rest := [p for p, rank in zip(pieces, found, strict=True) if rank is None]) else iter(())
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in found]

    def merge(self, pieces: list[bytes], one_by_one: bool = False) -> list[bytes]:
        """Packed ids of each pre-token after all merges.

        Equal pairs merge together in all pre-tokens. Should such a merge open a pair
        of lower rank, which must then come before further equal pairs, that pre-token
        is merged again ``one_by_one``: only its leftmost pair at a time.
        """
        raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        ids = self.byte_ids[raw]
        ids[ends] = -1
        after, before = np.arange(1, len(raw) + 1, dtype=np.int32), np.arange(-1, len(raw) - 1, dtype=np.int32)
        pair_rank = np.append(self._rate(ids[:-1], ids[1:]), np.int32(-1))
        alive = ids >= 0
        queue, early = RankQueue(self.size), []
        open_pairs = np.flatnonzero(pair_rank >= 0).astype(np.int32)
        queue.push(pair_rank[open_pairs], open_pairs)
        while entry := queue.pop():
            rank, at = entry
            at = at[pair_rank[at] == rank]  # of the others, a neighbour has merged since
            if not len(at):
                continue
            if one_by_one:
                first = np.unique(np.searchsorted(ends, at), return_index=True)[1]
                rest = np.setdiff1d(at, at[first])
                queue.push(np.full(len(rest), rank), rest)
                at = at[first]
            elif len(at) > 1:
                # pairs that overlap in a row: every other one merges, from the left
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():
                    index = np.arange(len(at))
                    at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
            middle = after[at]
            end = after[middle]
            after[at], before[end] = end, at
            ids[at] = rank
            alive[middle] = False
            pair_rank[middle] = -1
            left = before[at]
            touched = np.concatenate([at, left[left >= 0]])
            new = self._rate(ids[touched], ids[after[touched]])
            pair_rank[touched] = new
            if not one_by_one and (low := (new >= 0) & (new <= rank)).any():
                early.append(touched[low])
            open_ = new >= 0
            queue.push(new[open_], touched[open_])
        packed = ids[alive].astype("<u4").tobytes()
        stops = (np.cumsum(alive)[ends] * 4).tolist()
        found = [packed[i:j] for i, j in zip([0, *stops], stops, strict=False)]
        if early:
            again = np.unique(np.searchsorted(ends, np.concatenate(early))).tolist()
            for i, ids_again in zip(again, self.merge([pieces[i] for i in again], one_by_one=True), strict=True):
                found[i] = ids_again
        return found


class PieceEncoder:
    """Encodes texts pre-token by pre-token; ids of pre-tokens seen before are kept, up to a limit.

    Pre-tokens are looked up some hundred thousand at a time, also within a very long
    text, so memory doesn't grow with the texts.
    """

    LIMIT = 200_000  # pre-tokens kept
    AT_ONCE = 400_000  # pre-tokens looked up together
    LONG = 1 << 20  # characters of a text that is split bit by bit

    def __init__(self, pattern: str, encode_new: Callable[[list[str]], list[bytes]]):
        self.pattern = regex.compile(pattern)
        self.encode_new = encode_new
        self.known: dict[str, bytes] = {}

    def _split(self, text: str) -> Iterator[list[str]]:
        if len(text) <= self.LONG:
            yield self.pattern.findall(text)
            return
        matches = self.pattern.finditer(text)
        while pieces := [match[0] for match in islice(matches, self.AT_ONCE)]:
            yield pieces

    def _look_up(self, held: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        """Add the ids of each list of pre-tokens to those of its text."""
        if len(self.known) > self.LIMIT:
            self.known = {}
        new = list(set().union(*(pieces for _, pieces in held)) - self.known.keys())
        self.known.update(zip(new, self.encode_new(new), strict=True))
        for text, pieces in held:
            found[text].append(b"".join(map(self.known.__getitem__, pieces)))

    def encode(self, texts: list[str]) -> list[bytes]:
        found: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for pieces in self._split(text):
                held.append((i, pieces))
                size += len(pieces)
                if size > self.AT_ONCE:
                    self._look_up(held, found)
                    held, size = [], 0
        self._look_up(held, found)
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> PieceEncoder:
    merger = Merger(read_ranks(path))
    return PieceEncoder(pattern, lambda pieces: merger.encode([p.encode() for p in pieces]))


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    return [token for token, _ in sorted(read_ranks(path).items(), key=lambda x: x[1])]


def encode_column(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A column function from text to packed token ids; NULL counts as empty.

    Ids leave the worker every few megabytes of text, so that it never holds those of a whole batch.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path, pattern)
        for texts in (part for batch in batches for part in texts_by_bytes(batch)):
            yield pa.array(encoder.encode(texts), pa.binary())

    return encode


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded``: packed ids of each whole text and the bytes read back from them.

    A NULL text counts as empty and has no ids. Rows are independent, so repeated
    ids and texts each give their own row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token = _encoder(ranks_path, SPLIT_PATTERN), _tokens(ranks_path).__getitem__
        for part in (part for batch in batches for part in parts_by_bytes(batch, 1)):
            packed = encoder.encode(part[1].to_pylist())
            decoded = [b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in packed]
            yield pa.RecordBatch.from_arrays([part[0], *(pa.array(x, pa.binary()) for x in (packed, decoded))], names=["doc_id", "token_ids", "decoded"])

    return rows.mapInArrow(code, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded binary")


def default_ranks_path() -> str:
    """The GPT-2 style vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for all documents."""
    coded = encode_and_decode(read_documents(spark, source_dir), default_ranks_path())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
