"""Documents whose sets of word shingles are alike, by a join on parity sketches.

Every shingle flips one bit of a wide, sparse sketch, so two sketches differ in at most
as many bits as the sets differ in shingles. The sketch is cut into more blocks than
two similar sets of that size may differ in, so at least one block agrees. Documents
meet on equal blocks, a narrow sketch rejects most false pairs, and the sets decide.

Blocks with the most shingles come first in every document, and each document offers
only as many as its size requires: the first block that agrees is always among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from candlelake.llm.common import in_places, read_documents, stored, text_or_empty
from candlelake.llm.components import components
from candlelake.llm.words import WordHasher, mix, shingles

_U = np.uint64
SKETCH_WORDS = 8  # 64 bits each, of the narrow sketch
PLACES = 16  # for the hash of each id that is looked for; one in so many other ids shares a place


def most_different(a: int, b: int, percent: int) -> int:
    """How many shingles sets of these sizes may differ in at a Jaccard similarity of ``percent``."""
    return (100 - percent) * (a + b) // (100 + percent)


def block_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a sorted set: its fullest sketch blocks, in the scheme of each size band it may meet."""
    n = len(found)
    keys = []
    for band in range((-(-n * percent // 100)).bit_length(), n.bit_length() + 1):
        top = (1 << band) - 1  # the largest smaller partner in this band
        blocks = most_different(top, top * 100 // percent, percent) + 1
        smaller = min(n, top)
        need = most_different(n, n * 100 // percent if n <= top else smaller, percent) + 1
        block = ((found >> _U(32)) * _U(blocks) >> _U(32)).astype(np.int64)
        full = np.bincount(block, minlength=blocks)
        content = np.zeros(blocks, _U)
        held = np.flatnonzero(full)
        content[held] = np.bitwise_xor.reduceat(mix(found), (np.cumsum(full) - full)[held])
        first = np.argsort(-full, kind="stable")[:need]
        keys.append(mix(content[first] ^ mix(first.astype(_U) + _U(band << 40))))
    return np.concatenate(keys)


def narrow_sketch(found: np.ndarray) -> np.ndarray:
    """Parities of the shingles by a few hundred bits."""
    odd = np.bincount((found & _U(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_documents(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id, n, low, high, sketch, keys`` for rows ``doc_id, body``; (n, low, high) identifies the set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            ids, done = batch[0], 0
            for part in hasher.batches(batch[1].to_pylist()):
                sets = [shingles(words, length) for words in part]
                rows = {
                    "doc_id": ids[done : done + len(part)],
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "low": pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    "high": pa.array([int(np.add.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    "sketch": pa.array([narrow_sketch(s) for s in sets], pa.list_(pa.int64())),
                    "keys": pa.array([block_keys(s, percent).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                }
                done += len(part)
                yield pa.RecordBatch.from_arrays(list(rows.values()), names=list(rows))

    return texts.mapInArrow(sketch, "doc_id long, n long, low long, high long, sketch array<bigint>, keys array<bigint>")


def shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """``id, found``: the packed sorted set of each row ``doc_id, body``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            done = 0
            for part in hasher.batches(batch[1].to_pylist()):
                packed = pa.array([shingles(words, length).tobytes() for words in part], pa.binary())
                yield pa.RecordBatch.from_arrays([batch[0][done : done + len(part)], packed], names=["id", "found"])
                done += len(part)

    return texts.mapInArrow(pack, "id long, found binary")


@F.pandas_udf(LongType())
def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many shingles two packed sets share."""
    common = lambda a, b: len(np.intersect1d(np.frombuffer(a, _U), np.frombuffer(b, _U), assume_unique=True))
    return pd.Series([common(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    both = both.withColumn("shared", _shared("left", "right"))
    either = (F.octet_length("left") + F.octet_length("right")) / 8 - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * either).select("a", "b")


def similar_groups(
    docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that a document reaches by links.

    Documents link when their sets of ``length``-word shingles have a Jaccard similarity
    of at least ``percent``. Words are what ASCII white space separates, with A-Z in lower
    case. Fewer words than ``length`` form one shingle; a text without words (or NULL) has
    none and stands alone. Equal sets count as one until the end. A pair within one key is
    compared only while its members aren't connected, so a large group of near copies
    costs about its size. A NULL id takes the component of its equal set, if any. Different
    texts with one id count as one document, which links as soon as one of them does.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("body"))
    every = stored(sketch_documents(texts, length, percent), "sketches")
    same = ["n", "low", "high"]
    classes = every.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    classes = stored(classes, "classes")
    # both sides of these two joins grow with the corpus, so neither is broadcast, however few texts there are
    first = every.join(classes.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")

    # documents by key, for keys that several share
    by_key = Window.partitionBy("key")
    offers = first.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    members = offers.withColumn("pivot", F.min("id").over(by_key)).withColumn("last", F.max("id").over(by_key)).where("pivot < last")
    members = stored(members.select("key", "id", "pivot").distinct(), "offers")
    # similar documents share many keys; of those with the same documents, one does
    marks = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    groups = members.groupBy("key", "pivot").agg(F.count(F.lit(1)).alias("size"), *marks)
    groups = groups.groupBy("pivot", "size", "mark1", "mark2").agg(F.min("key").alias("key"))
    members = stored(members.join(groups.select("key"), "key", "left_semi"), "members")
    ids = members.select(F.col("id").alias("doc_id")).distinct()
    # a hash of the ids leaves few rows besides those needed, so that not all are shuffled
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES * (ids.count() + 1)))
    needed = lambda rows: in_places(rows, place, ids.select(place)).join(ids.hint("merge"), "doc_id", "left_semi")
    details = stored(needed(every).select(F.col("doc_id").alias("id"), "n", "sketch").distinct(), "details")
    sets = stored(shingle_sets(needed(texts), length), "sets")

    def may_link(a: str, b: str) -> Column:
        """Whether sizes and narrow sketches leave it open."""
        differ = sum(F.bit_count(F.get(f"sketch_{a}", F.lit(i)).bitwiseXOR(F.get(f"sketch_{b}", F.lit(i)))) for i in range(SKETCH_WORDS))
        n_a, n_b = F.col(f"n_{a}"), F.col(f"n_{b}")
        return (100 + percent) * F.greatest(F.abs(n_a - n_b), differ) <= (100 - percent) * (n_a + n_b)

    stars = members.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(details.toDF("a", "n_a", "sketch_a"), "a").join(details.toDF("b", "n_b", "sketch_b"), "b")
    links = stored(_verified(stars.where(may_link("a", "b")).select("a", "b"), sets, percent), "links")
    joined = components(links)

    # what is still apart within a key: each document outside the key's largest component meets the others
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed.select("key", "id", "pivot", "component"), "placed")
    sizes = placed.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
    largest = largest.where("parts > 1").select("key", F.col("most.component").alias("main"))
    apart = placed.join(largest, "key").join(details, "id").where("id <> pivot")
    own = ("key", "id", "component", "n", "sketch")
    left = apart.where("component <> main").select(*own).toDF("key", "x", "of_x", "n_x", "sketch_x")
    right = apart.select(*own, "main").toDF("key", "y", "of_y", "n_y", "sketch_y", "main")
    # the join itself rejects pairs by their sketches, so they never become rows
    open_ = (left["key"] == right["key"]) & F.expr("of_x <> of_y and (of_y = main or x < y)") & may_link("x", "y")
    rest = left.join(right, open_)
    rest = rest.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    links = links.union(_verified(rest, sets, percent))
    joined = components(links)

    ends = classes.select(*same, "id").join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return every.select("doc_id", *same).join(ends, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their four-word shingles."""
    return similar_groups(read_documents(spark, source_dir), length=4, percent=85)
