"""Long passages that repeat across documents, found exactly and without comparing pairs.

A text is a sequence of units (bytes or words). Of the shorter blocks inside a window of
``length`` units, the one with the least hash is the window's anchor. Equal windows have
equal anchors, so only passages around an anchor that occurs more than once need to meet,
and neighbouring windows mostly share their anchor. Passages meet by anchor in one
partition, where a matcher decides which of their windows occur earlier. The passages of
an anchor that very many documents share are dealt out in parts; what is new within its
part is then compared with the other parts by a hash of each window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.common import parts_by_bytes, stored, text_or_empty
from candlelake.llm.words import _BASE, mix

_U = np.uint64
_PLACE = _U((1 << 28) - 1)  # low bits of a packed hash that hold a place in the batch


class Units(ABC):
    """How texts divide into units, and how passages with a common anchor are matched."""

    length: int  # of the windows that count as repeats
    block: int  # of the anchors
    same_document: bool  # whether an earlier start in the same document counts
    gather = 4 << 20  # bytes of passages that a matcher takes at once; twice as many before it divides an anchor
    sharing = 5000  # documents that share an anchor for each part that its passages are dealt out in

    @abstractmethod
    def split(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        """A 64-bit value for each unit of each text, for some texts at a time."""

    @abstractmethod
    def passages(self, text: str, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The content of unit ranges."""

    @abstractmethod
    def earlier(self, passages: list[bytes], docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """For each passage, whether each of its windows also starts earlier in another of them."""

    @abstractmethod
    def values(self, passages: list[bytes]) -> list[np.ndarray]:
        """A 64-bit value for each unit of each passage."""

    @abstractmethod
    def windows(self, passages: list[bytes]) -> np.ndarray:
        """How many windows each passage has."""


def _run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` units, in linear time; there must be as many units."""
    factor = np.full(len(units), _BASE, _U)
    powers = np.multiply.accumulate(factor)
    factor[:] = pow(_BASE, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(units * powers)])
    return mix((sums[length:] - sums[:-length]) * np.multiply.accumulate(factor)[: len(units) - length + 1])


def window_hashes(parts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window of the sequences, none of which is shorter than a window."""
    sizes, units = np.array([len(p) for p in parts]), np.concatenate(parts)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(units))  # units from each place to its sequence's end
    inside = np.flatnonzero(left >= length)
    return _run_hashes(units, length)[inside], _run_hashes(mix(units), length)[inside]


def anchors(parts: list[np.ndarray], length: int, block: int) -> list[tuple[np.ndarray, ...]]:
    """Of each sequence: the anchors' hashes, the first and last window start that each serves,
    and whether it occurs more than once between them."""
    sizes = np.array([len(p) for p in parts])
    units, width = np.concatenate(parts) if parts else np.zeros(0, _U), length - block + 1
    none = (np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    if len(units) < length:
        return [none] * len(parts)
    hashes = _run_hashes(units, block)
    # the least (hash, place) of each window, from running minima to both sides of every width-th place
    packed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=_U)
    rows = np.concatenate([packed, np.full(-len(packed) % width, ~_U(0))]).reshape(-1, width)
    to_right = np.minimum.accumulate(rows, axis=1).ravel()
    to_left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(units) - length + 1
    place = (np.minimum(to_left[:n], to_right[width - 1 : width - 1 + n]) & _PLACE).astype(np.int64)
    found, at = [], 0
    for size in sizes.tolist():
        where = place[at : at + size - length + 1] if size >= length else place[:0]
        own = hashes[where]
        # by hash and not by place: text that repeats itself throughout has one anchor, not one a window
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        last = np.append(first[1:], len(own)) - 1
        found.append((own[first], first, last, where[first] != where[last]) if len(own) else none)
        at += size
    return found


def _anchored(units: Units, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    for parts in units.split(texts):
        yield from anchors(parts, units.length, units.block)


def repeated_ranges(docs: DataFrame, units: Units) -> DataFrame:
    """``doc_id, whole, ranges`` for documents ``doc_id, body`` that repeat something earlier.

    ``whole`` marks a copy of a text with a smaller id; otherwise ``ranges`` holds unit
    ranges that may touch or overlap. Ids must be unique among different texts; a row that
    occurs several times is one document.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in parts_by_bytes(batch, 2):
                keys, again = [], []
                for hashes, _, _, repeats in _anchored(units, rows[2].to_pylist()):
                    kinds, counts = np.unique(hashes, return_counts=True)
                    keys.append(kinds.view(np.int64))
                    within = np.union1d(kinds[counts > 1], hashes[repeats]).view(np.int64)
                    again.append(within if units.same_document else [])
                lists = [pa.array(x, pa.list_(pa.int64())) for x in (keys, again)]
                yield pa.RecordBatch.from_arrays([rows[0], rows[1], *lists], names=["doc_id", "text_hash", "keys", "again"])

    hashed = docs.select("doc_id", F.unhex(F.md5("body")).alias("text_hash"), "body")
    marks = stored(hashed.mapInArrow(mark, "doc_id long, text_hash binary, keys array<bigint>, again array<bigint>"), "anchors")
    narrow = marks.select("doc_id", "text_hash")
    firsts = narrow.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    copies = stored(narrow.join(firsts, "text_hash").where("doc_id > first").select("doc_id").distinct(), "copies")

    texts = marks.join(copies, "doc_id", "left_anti")
    offers = texts.select("doc_id", F.explode("keys").alias("key"))
    shared = offers.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("n"))
    shared = shared.where("low < high").select("key", F.ceil(F.col("n") / units.sharing).cast("int").alias("parts"))
    if units.same_document:
        shared = shared.union(texts.select(F.explode("again").alias("key"), F.lit(1))).groupBy("key").agg(F.max("parts").alias("parts"))
    # 0 for anchors in one part
    part = F.when(F.col("parts") > 1, 1 + F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(0).cast("int").alias("part")
    wanted = offers.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", part)).alias("keys"))
    wanted = stored(wanted, "repeated-anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in parts_by_bytes(batch, 1, 1 << 20):
                ids, bodies = rows[0].to_pylist(), rows[1].to_pylist()
                out: list[list] = [[], [], [], [], []]
                for doc_id, body, keys, (hashes, first, last, _) in zip(ids, bodies, rows[2], _anchored(units, bodies), strict=True):
                    part_of = dict(zip(*(keys.values.field(k).to_pylist() for k in ("key", "part")), strict=True))
                    own = hashes.view(np.int64).tolist()
                    mine = np.array([k in part_of for k in own], bool)
                    own = [k for k in own if k in part_of]
                    first, last = first[mine], last[mine] + units.length
                    out[0].extend(own)
                    out[1].extend([part_of[k] for k in own])
                    out[2].extend([doc_id] * len(first))
                    out[3].extend(first.tolist())
                    out[4].extend(units.passages(body, first, last))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                names = ["key", "part", "doc_id", "start", "passage"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(out, kinds, strict=True)], names=names)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages, doc_ids, starts, divided in _by_anchor(batches, units.gather):
            # a passage that came before in full is a repeat in full
            first_seen: dict[bytes, int] = {}
            origin = np.array([first_seen.setdefault(p, i) for i, p in enumerate(passages)])
            place = np.arange(len(passages))
            within = units.same_document & (doc_ids[origin] == doc_ids) & (starts[origin] < starts)  # not the same row again
            full = (origin < place) & ((doc_ids[origin] < doc_ids) | within)
            left = np.flatnonzero(~full)
            hits = units.earlier([passages[i] for i in left.tolist()], doc_ids[left], starts[left]) if len(left) else []
            ids, begins, ends = [], [], []
            for i, hit in zip(left.tolist(), hits, strict=False):
                edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
                ids += [doc_ids[i]] * (len(edges) // 2)
                begins += (starts[i] + edges[::2]).tolist()
                ends += (starts[i] + edges[1::2] - 1 + units.length).tolist()
            windows = units.windows([passages[i] for i in np.flatnonzero(full).tolist()])
            columns = (
                np.concatenate([doc_ids[full], np.array(ids, np.int64)]), np.concatenate([starts[full], np.array(begins, np.int64)]),
                np.concatenate([starts[full] + windows + units.length - 1, np.array(ends, np.int64)]),
            )
            none = pa.nulls(len(columns[0]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), none, none], names=found_names)
            # of a divided anchor, a window that is new here may still occur earlier in another part
            unsure = [(i, ~hit) for i, hit in zip(left.tolist(), hits, strict=False) if divided[i] and not hit.all()]
            if unsure:
                new = np.concatenate([n for _, n in unsure])
                begins = np.concatenate([starts[i] + np.flatnonzero(n) for i, n in unsure])
                ids = np.repeat(doc_ids[[i for i, _ in unsure]], [n.sum() for _, n in unsure])
                codes = [h[new].view(np.int64) for h in window_hashes(units.values([passages[i] for i, _ in unsure]), units.length)]
                rows = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, begins, begins + units.length, *codes)], names=found_names)
                yield from (rows.slice(i, 1 << 16) for i in range(0, len(rows), 1 << 16))

    found_names = ["doc_id", "start", "end", "code", "code2"]
    passages = docs.join(wanted, "doc_id").select("doc_id", "body", "keys")
    passages = passages.mapInArrow(cut, "key long, part int, doc_id long, start long, passage binary").repartition("key", "part")
    found = passages.sortWithinPartitions("key", "part", "doc_id", "start").mapInArrow(match, ", ".join(f"{n} long" for n in found_names))
    found = stored(found, "matches")
    # at most one window of a kind comes from each part, or one document's
    first = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("code", "code2"))
    later = F.col("first.doc_id") < F.col("doc_id")
    if units.same_document:
        later = F.col("first") < F.struct("doc_id", "start")
    across = found.where("code is not null").withColumn("first", first).where(later)
    ranges = found.where("code is null").union(across.drop("first"))
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    whole = copies.select("doc_id", F.lit(True).alias("whole"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("ranges"))
    return stored(ranges.select("doc_id", F.lit(False).alias("whole"), "ranges").union(whole), "repeats")


def _by_anchor(batches: Iterator[pa.RecordBatch], gather: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Passages, documents, starts and whether other passages of the anchor are elsewhere; several anchors at a time.

    An anchor is divided only when ``2 * gather`` bytes have come together.
    """
    rows: list[tuple] = []
    size, last, carried = 0, None, None  # carried: the anchor that the previous rows broke off in

    def gathered(broken: tuple | None) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        keys, parts, doc_ids, starts, passages = zip(*rows, strict=True)
        divided = [part > 0 or (key, part) in (carried, broken) for key, part in zip(keys, parts, strict=True)]
        return list(passages), np.array(doc_ids), np.array(starts), np.array(divided)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            same = row[:2] == last
            if size > (2 * gather if same else gather):
                yield gathered(last if same else None)
                rows, size, carried = [], 0, last if same else None
            last, size = row[:2], size + len(row[4])
            rows.append(row)
    if rows:
        yield gathered(None)


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges: those that touch or overlap become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_ranges(docs: DataFrame, units: Units, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, body, whole, ranges`` for every document."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("body"))
    return texts.join(repeated_ranges(texts, units), "doc_id", "left").select("doc_id", "body", "whole", "ranges")
