"""Removal of long word passages that occur in earlier documents.

Of the blocks of half a window's length inside each window, the one with the least hash
stands for it. Equal windows have equal blocks, so only texts that share such a block are
compared around it, and neighbouring windows that repeat join into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import read_documents
from candlelake.llm.repeats import Units, merged, with_ranges
from candlelake.llm.words import WordHasher, mix, runs


class Words(Units):
    same_document = False

    def __init__(self, length: int = 50):
        self.length, self.block = length, max(1, length // 2)

    def split(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        yield from WordHasher().batches(texts)

    def values(self, passages: list[bytes]) -> list[np.ndarray]:
        return WordHasher().hashes(passages)

    def passages(self, text: str, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        words = text.encode().split()
        return [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def windows(self, passages: list[bytes]) -> np.ndarray:
        return np.array([p.count(b" ") + 2 for p in passages], np.int64) - self.length

    def earlier(self, passages: list[bytes], docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        # two hashes with different multipliers of every run of 64-bit word hashes
        words = WordHasher().hashes(passages)
        found = [runs(w, self.length) for w in words]
        pairs = np.concatenate(found), np.concatenate([runs(mix(w), self.length) for w in words])
        owner = docs[np.repeat(np.arange(len(found)), [len(f) for f in found])]
        order = np.lexsort((owner, *pairs))
        groups = np.flatnonzero(np.append(True, (np.diff(pairs[0][order]) != 0) | (np.diff(pairs[1][order]) != 0)))
        first = np.repeat(owner[order][groups], np.diff(np.append(groups, len(order))))
        hit = np.zeros(len(owner), bool)
        hit[order] = owner[order] > first
        return np.split(hit, np.cumsum([len(f) for f in found])[:-1])


def remove_repeated_words(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, spans, kept``: texts without words of a passage from a document with a smaller id.

    Words are what ASCII white space separates. Passages have ``length`` words or more and
    are judged on the input. ``spans`` are the maximal removed word ranges, ``kept`` the
    other words, joined by one space. A NULL text has no words. A text that has a NULL id
    is neither cut nor compared. A row that occurs several times is cut alike each time.
    """
    units = Words(length)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for body, whole, ranges in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                words = body.encode().split()
                cut = ([(0, len(words))] if len(words) >= length else []) if whole else merged(ranges)
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in cut])
                for a, b in reversed(cut):
                    del words[a:b]
                kept.append(b" ".join(words))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch[0], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "spans", "kept"])

    return with_ranges(docs, units, id_col, text_col).mapInArrow(
        keep, "doc_id long, n_words long, spans array<struct<start:bigint,end:bigint>>, kept string"
    )


def unique_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages of 50 words from earlier ones: counts and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_words(read_documents(spark, source_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
