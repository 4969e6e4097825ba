"""Shards of near equal bytes by a k-d tree over document metadata.

Documents are counted into a bounded grid over their metadata. The tree is grown on
the grid: each node is cut at the byte-weighted median along its widest dimension
until it holds at most the target bytes. Leaves, heaviest first, then fill the
lightest shard. Only the grid and the list of leaves, both of bounded size, are ever
seen by one task or the driver.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.common import positions_by_range, read_documents, stored, text_or_empty

#: Steps of the grid along each dimension; with two dimensions it has at most their square of cells.
GRID_STEPS = 256
#: Leaves that a shard takes on average; more leaves make more even shards.
LEAVES_PER_SHARD = 32


def text_dimensions(body: str = "body") -> dict[str, Column]:
    """Metadata that equal texts share, so that copies land in one shard: log of the length, and a digest."""
    return {
        "length": F.log2(F.octet_length(body) + F.lit(1.0)),
        "digest": F.crc32(F.col(body)) / F.lit(float(2**32)) * 8,
    }


def _grid(rows: DataFrame, names: list[str]) -> DataFrame:
    """Replace each dimension by its step between the least and greatest value; NULL goes to step 0."""
    ends = rows.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    widths = {n: (ends[f"max_{n}"] or 0.0) - (ends[f"min_{n}"] or 0.0) for n in names}
    # all dimensions keep their proportions, so the widest one also spans most steps
    unit = (max(widths.values(), default=0.0) or 1.0) / (GRID_STEPS - 1)
    steps = {n: F.coalesce(F.floor((F.col(n) - F.lit(ends[f"min_{n}"] or 0.0)) / unit), F.lit(0)).cast("int") for n in names}
    return rows.withColumns(steps)


def _cut(cells: DataFrame, names: list[str], target: float) -> DataFrame:
    """Cut every node above the target at its weighted median along its widest dimension."""
    node = Window.partitionBy("node")
    spread = {n: F.max(n).over(node) - F.min(n).over(node) for n in names}
    widest = F.greatest(*[F.struct(s.alias("spread"), F.lit(i).alias("axis")) for i, s in enumerate(spread.values())])
    cells = cells.withColumns({"widest": widest, "total": F.sum("bytes").over(node)})
    along = F.coalesce(*[F.when(F.col("widest.axis") == i, F.col(n)) for i, n in enumerate(names)])
    cells = cells.withColumn("along", along)
    ordered = node.orderBy("along")
    below = F.coalesce(F.sum("bytes").over(ordered.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.sum("bytes").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    right = (F.col("below") + F.col("upto") > F.col("total")).cast("long")  # the middle of these cells lies past half
    open_ = (F.col("total") > target) & (F.col("widest.spread") > 0)
    return (
        cells.withColumns({"below": below, "upto": upto})
        .withColumn("node", F.when(open_, F.col("node") * 2 + right).otherwise(F.col("node") * 2))
        .select(*names, "bytes", "node")
    )


def pack_leaves(leaves: dict[int, int], shards: int) -> dict[int, int]:
    """Deal leaves, heaviest first, each to the shard that is lightest by then."""
    loads = [(0, shard) for shard in range(shards)]
    place = {}
    for leaf, weight in sorted(leaves.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        place[leaf] = shard
        heapq.heappush(loads, (load + weight, shard))
    return place


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", leaves_per_shard: int = LEAVES_PER_SHARD
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: shards of near equal bytes.

    ``size`` is the text's UTF-8 bytes plus one (NULL: no bytes), ``slot`` counts a
    shard's rows from 0 in id order. Equal texts share a shard unless their copies
    outweigh a whole shard; then the copies are spread by id. An empty table gives
    no rows; repeated and NULL ids are rows like any other.
    """
    spark = docs.sparkSession
    dims = text_dimensions()
    names = list(dims)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body")).select(
        "doc_id",
        (F.octet_length("body") + F.lit(1).cast("long")).alias("size"),
        F.crc32("body").alias("text_crc32"),
        *[c.alias(n) for n, c in dims.items()],
    )
    rows = _grid(stored(rows, "shard-rows"), names)
    cells = stored(rows.groupBy(*names).agg(F.sum("size").alias("bytes")), "shard-grid")
    total = cells.agg(F.sum("bytes")).first()[0] or 0
    target = total / (shards * leaves_per_shard)

    tree = cells.withColumn("node", F.lit(1).cast("long"))
    for _ in range(math.ceil(math.log2(shards * leaves_per_shard)) + 1):
        tree = _cut(tree, names, target)
    tree = stored(tree, "shard-tree")
    leaves = {r.node: r.bytes for r in tree.groupBy("node").agg(F.sum("bytes").alias("bytes")).collect()}

    # a leaf that one shard can't hold is dealt in parts by id
    parts = {leaf: math.ceil(weight / target) if weight > total / shards else 1 for leaf, weight in leaves.items()}
    pieces = {(leaf, part): weight // parts[leaf] for leaf, weight in leaves.items() for part in range(parts[leaf])}
    place = pack_leaves(pieces, shards)
    table = spark.createDataFrame(
        [(leaf, [place[leaf, part] for part in range(n)]) for leaf, n in parts.items()], "node long, places array<int>"
    )
    # both are bounded by the grid, whatever the number of documents
    where = F.broadcast(tree.join(F.broadcast(table), "node").select(*names, "places"))
    part = F.pmod(F.xxhash64("doc_id"), F.size("places")).cast("int")
    placed = rows.join(where, names).select("doc_id", "size", "text_crc32", F.get("places", part).alias("shard"))

    placed, ranges = positions_by_range(placed, "shard", "doc_id", "shard-order")
    return placed.join(F.broadcast(ranges), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - F.col("first")).alias("slot")
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(read_documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
