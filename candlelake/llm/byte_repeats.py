"""Removal of long byte strings that occur earlier in the corpus, by suffix sorting.

Passages that may repeat each other are joined into one text whose suffixes are sorted in
two stages: those smaller than their successor directly, the others by scanning the sorted
ones bucket by bucket. Windows that are equal then lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import read_documents
from candlelake.llm.repeats import Units, merged, with_ranges
from candlelake.llm.words import mix

_GAP = b"\xff"  # never part of UTF-8


def _words_at(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)]).astype(np.uint64)
    value = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | padded[i : i + len(value)]
    return value


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes, at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # a suffix is smaller than its successor if the next different byte is larger
    changes = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    next_change = changes[np.searchsorted(changes, np.arange(n))]
    rises = np.append(text, 0)[next_change + 1] > text
    rises[next_change == n - 1] = False

    eight = _words_at(text, depth)
    small = np.flatnonzero(rises)
    small = small[np.argsort(eight[small], kind="stable")]
    group = np.cumsum(np.append(True, np.diff(eight[small]) != 0)) if len(small) else small
    for at in range(8, depth, 8):
        alike = np.append(False, np.diff(group) == 0)
        tied = np.flatnonzero(alike | np.append(alike[1:], False))
        if not len(tied):
            break
        rest = eight[small[tied] + at]
        order = np.lexsort((rest, group[tied]))
        small[tied] = small[tied][order]
        rest = rest[order]
        split = np.zeros(len(small), bool)
        split[tied[1:]] = (np.diff(rest) != 0) & (np.diff(group[tied]) == 0)
        group = np.cumsum(np.append(True, np.diff(group) != 0) | split)

    # in each bucket of a first byte, the falling suffixes come first; scanning finds them in order
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    falling[text[-1]].append(np.array([n - 1]))
    cuts = np.searchsorted(text[small], np.arange(257))
    result = []

    def scan(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~rises[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, edges) if len(before) else ():
            falling[text[part[0]]].append(part)

    for byte in range(256):
        done = 0
        while done < len(falling[byte]):  # scanning may add to this very bucket
            new = np.concatenate(falling[byte][done:])
            done = len(falling[byte])
            result.append(new)
            scan(new)
        rising = small[cuts[byte] : cuts[byte + 1]]
        result.append(rising)
        scan(rising)
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it, up to ``depth``."""
    padded = np.concatenate([text, np.zeros(depth + 1, np.uint8)])
    eight = _words_at(text, depth)
    shared = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    while len(open_):
        at = shared[open_]
        same = (at + 8 <= depth) & (eight[order[open_] + at] == eight[order[open_ - 1] + at])
        rest = open_[~same]
        while len(rest):
            at = shared[rest]
            rest = rest[(at < depth) & (padded[order[rest] + at] == padded[order[rest - 1] + at])]
            shared[rest] += 1
        open_ = open_[same]
        shared[open_] += 8
    return shared


class Bytes(Units):
    same_document = True

    def __init__(self, length: int = 100):
        self.length, self.block = length, max(1, length * 3 // 10)

    def split(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        for i in range(0, len(texts), 100):
            yield self.values([t.encode() for t in texts[i : i + 100]])

    def values(self, passages: list[bytes]) -> list[np.ndarray]:
        values = mix(np.arange(1, 257, dtype=np.uint64))
        return [values[np.frombuffer(p, np.uint8)] for p in passages]

    def passages(self, text: str, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw = text.encode()
        return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def windows(self, passages: list[bytes]) -> np.ndarray:
        return np.array([len(p) for p in passages], np.int64) - self.length + 1

    def earlier(self, passages: list[bytes], docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        text = np.frombuffer(_GAP.join(passages) + _GAP, np.uint8)
        sizes = np.array([len(p) for p in passages])
        begins = np.cumsum(sizes + 1) - sizes - 1
        owner = np.repeat(np.arange(len(passages)), sizes + 1)
        offset = np.arange(len(text)) - begins[owner]
        order = sort_suffixes(text, self.length)
        order = order[offset[order] + self.length <= sizes[owner[order]]]
        alike = common_prefixes(text, order, self.length) >= self.length
        # when each window starts: by document, then by place
        when = (np.unique(docs, return_inverse=True)[1][owner[order]] << 32) + starts[owner[order]] + offset[order]
        groups = np.flatnonzero(~alike)
        first = np.repeat(np.minimum.reduceat(when, groups), np.diff(np.append(groups, len(order)))) if len(order) else when
        hit = np.zeros(len(text), bool)
        hit[order[when > first]] = True
        return [hit[a : a + n] for a, n in zip(begins.tolist(), self.windows(passages).tolist(), strict=True)]


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: texts without bytes that repeat ``length`` bytes from earlier on.

    Earlier means in a document with a smaller id, or before in the same one; all is judged
    on the input. ``spans`` are the maximal removed byte ranges, ``kept`` the remaining bytes.
    A NULL text counts as empty. A text that has a NULL id is neither cut nor compared. A
    row that occurs several times is cut alike each time, and not for being its own copy.
    """
    units = Bytes(length)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for body, whole, ranges in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                raw = body.encode()
                cut = ([(0, len(raw))] if len(raw) >= length else []) if whole else merged(ranges)
                edges = [0, *(x for span in cut for x in span), len(raw)]
                sizes.append(len(raw))
                spans.append([{"start": a, "end": b} for a, b in cut])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch[0], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    return with_ranges(docs, units, id_col, text_col).mapInArrow(
        keep, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def unique_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without strings of 100 bytes that occur earlier: counts and a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, source_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
