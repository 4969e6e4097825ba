"""Token-id files compressed by a grammar, with random access.

Documents are tokenized in id order and cut into shards of bounded size. In each
shard, frequent pairs of symbols are replaced by new symbols again and again. A shard
is one row of a Parquet table: its documents, the rules, the length that each symbol
expands to, and the remaining sequence. The lengths locate any token without
expanding what comes before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.byte_bpe import SPLIT_PATTERN, PieceEncoder
from candlelake.llm.common import parts_by_bytes, read_documents, text_or_empty
from candlelake.session import new_workspace

END = 0  # closes every document
SHARD_TOKENS = 1 << 20
_SCHEMA = "range int, number int, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, rules binary, rule_lengths binary, sequence binary"


@dataclass
class Grammar:
    """``first`` is the first symbol that stands for a pair; symbol ``first + i`` expands to ``rules[i]``, ``lengths[i]`` ids in all."""

    first: int
    rules: np.ndarray  # (n, 2)
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``end`` of the shard; only symbols that reach into that range are expanded."""
        rule = self.sequence.astype(np.int64) - self.first
        own = np.where(rule >= 0, self.lengths[np.maximum(rule, 0)] if len(self.lengths) else 1, 1).astype(np.int64)
        stops = np.cumsum(own)
        total = int(stops[-1]) if len(stops) else 0
        end = total if end is None else min(end, total)
        if start >= end:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(stops, start, "right"), np.searchsorted(stops, end, "left") + 1
        symbols, skipped = self.sequence[low:high], int(stops[low] - own[low])
        while len(self.rules) and (pairs := symbols >= self.first).any():
            width = np.where(pairs, 2, 1)
            wide = np.repeat(symbols, width)
            at = (np.cumsum(width) - width)[pairs]
            wide[at], wide[at + 1] = self.rules[symbols[pairs] - self.first].T
            symbols = wide
        return symbols[start - skipped : end - skipped]


def compress(ids: np.ndarray, least: int = 32, gain: float = 0.03) -> Grammar:
    """Replace pairs seen at least ``least`` times, until a pass shortens the sequence by less than ``gain``.

    One pass replaces many pairs. Where two of them overlap, the clearly more frequent one
    wins. The end mark joins no pair, so documents start at whole symbols. Rarer pairs are
    left alone: a rule takes 12 bytes, and a symbol that it saves takes less once compressed.
    """
    ids = np.ascontiguousarray(ids, np.uint32)
    first = next_symbol = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    lengths = np.zeros(0, np.uint32)
    while len(ids) > 2 * least:
        codes = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:]
        codes[(ids[:-1] == END) | (ids[1:] == END)] = 0
        ordered = np.sort(codes)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(starts, len(ordered)))
        frequent = (counts >= least) & (ordered[starts] != 0)
        pairs, counts = ordered[starts][frequent], counts[frequent]
        if not len(pairs):
            break
        at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        found = np.flatnonzero(pairs[at] == codes)
        rank = np.empty(len(pairs), np.int64)
        # pairs of about equal count are ranked at random, else long chains would yield one pair each
        rank[np.lexsort((pairs * np.uint64(0x9E3779B97F4A7C15), -np.log2(counts).astype(int)))] = np.arange(len(pairs))
        score = np.full(len(codes) + 2, np.iinfo(np.int64).max)
        score[found + 1] = rank[at[found]]
        own = score[found + 1]
        # of equal neighbours, as in a run of one id, every other one from the left
        equal = (score[found] == own) & (own >= 0)
        index = np.arange(len(found))
        parity = (index - np.maximum.accumulate(np.where(equal, 0, index))) % 2
        wins = (score[found] >= own) & (score[found + 2] >= own) & (parity == 0)
        chosen = found[wins]
        clash = np.flatnonzero(np.diff(chosen) == 1)
        if len(clash):
            chosen = np.delete(chosen, clash + 1)
        used, new = np.unique(at[chosen], return_inverse=True)
        if len(chosen) < gain * len(ids):
            break
        ids = ids.copy()
        ids[chosen] = next_symbol + new
        rules.append(np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        own_rule = rules[-1].astype(np.int64) - first
        halves = np.where(own_rule >= 0, np.append(lengths, 1)[np.minimum(np.maximum(own_rule, 0), len(lengths))], 1)
        lengths = np.append(lengths, halves.sum(axis=1).astype(np.uint32))
        next_symbol += len(used)
        ids = np.delete(ids, chosen + 1)
    return Grammar(first, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), lengths, ids)


@lru_cache(maxsize=2)
def _tokenizer(path: str, pattern: str | None) -> Callable[[list[str]], list[bytes]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(pattern, encode).encode if pattern else encode


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    pattern: str | None = SPLIT_PATTERN, shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all texts in id order and write the compressed shards to ``path``.

    A NULL or empty text has only its end mark. NULL ids come first; rows that repeat
    an id follow one another. A text longer than a shard fills one of its own. Give the
    ``pattern`` only if the tokenizer treats its matches separately: the library then
    encodes each distinct match once a batch.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encode = _tokenizer(tokenizer_path, pattern)
        part, end = TaskContext.get().partitionId(), np.uint32(END).tobytes()
        number, ids, tokens, size = 0, [], [], 0

        def shard() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(tokens), "<u4")
            grammar = compress(flat)
            rules = np.append(np.uint32(grammar.first), grammar.rules.ravel()).astype("<u4").tobytes()
            row = (part, number, len(flat), ids, [len(t) // 4 for t in tokens], rules, grammar.lengths.astype("<u4").tobytes(), grammar.sequence.astype("<u4").tobytes())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
            names = [x.split()[0] for x in _SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for rows in parts_by_bytes(batch, 1):
                for doc_id, packed in zip(rows[0].to_pylist(), encode(rows[1].to_pylist()), strict=True):
                    if ids and size + len(packed) // 4 >= shard_tokens:
                        yield shard()
                        number, ids, tokens, size = number + 1, [], [], 0
                    ids.append(doc_id)
                    tokens.append(packed + end)
                    size += len(packed) // 4 + 1
        if ids:
            yield shard()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("body"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, _SCHEMA).write.parquet(path)


def read_grammar(rules: bytes, lengths: bytes, sequence: bytes) -> Grammar:
    first, *_ = head = np.frombuffer(rules, "<u4")
    return Grammar(int(first), head[1:].reshape(-1, 2), np.frombuffer(lengths, "<u4"), np.frombuffer(sequence, "<u4"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, token_ids``: each document's packed ids, and how many ids lie before it in all files."""
    shards = spark.read.schema(_SCHEMA).parquet(path)
    # running totals in two steps: over the ranges, of which there are few, and within each range
    ranges = shards.groupBy("range").agg(F.sum("n_tokens").alias("tokens"))
    ranges = ranges.select("range", F.coalesce(F.sum("tokens").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("range", "number", "n_tokens").withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    starts = starts.join(F.broadcast(ranges), "range").select("range", "number", (F.col("earlier") + F.col("inside")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = read_grammar(row["rules"], row["rule_lengths"], row["sequence"]).expand()
                stops = np.cumsum(row["doc_tokens"])
                begins = stops - row["doc_tokens"]
                packed = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"], pa.int64()), pa.array(packed, pa.binary())],
                    names=["doc_id", "start", "token_ids"],
                )

    placed = shards.join(starts, ["range", "number"]).select("start", "doc_ids", "doc_tokens", "rules", "rule_lengths", "sequence")
    return placed.mapInArrow(documents, "doc_id long, start long, token_ids binary")


def token_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report each document from what is read back."""
    path = new_workspace(spark, "token-files")
    write_tokens(read_documents(spark, source_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
