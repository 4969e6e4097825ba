"""Exact deduplication of texts by a 128-bit content hash.

Texts are grouped by hash and then by their bytes, so two texts that merely share
a hash stay apart. Copies of one text collapse inside each task before the
shuffle; no task ever gathers the rows of a large group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import read_documents, text_or_empty


def md5_bytes(text: Column) -> Column:
    """A 128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest (or, with ``keep='largest'``, the largest) id among
    equal texts. A NULL text counts as empty, and all empty texts are copies of one
    another. Rows that repeat an id and its text are all marked kept when that id
    stays. A NULL id never outranks another id; when a group has no other, its rows
    have a NULL ``keep_id`` and are kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))
    texts = texts.withColumn("content_hash", content_hash(F.col("body")))
    # Grouping by the text itself is the byte comparison; texts without a copy drop out here.
    groups = (
        texts.groupBy("content_hash", "body")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    grouped = F.col("group_size").isNotNull()
    return (
        rows.join(groups, ["content_hash", "text_sha256"], "left")
        .withColumn("keep_id", F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies among all documents; of equal texts the row with the largest id stays."""
    return copy_groups(read_documents(spark, source_dir), keep="largest")
