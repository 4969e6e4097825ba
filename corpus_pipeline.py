"""From raw documents to training tokens, one stored table per stage.

Each stage takes all documents that the one before it kept and returns those it
keeps, with the columns of the documents table; the last stage adds the tokens.
Stages tell rows apart by their place in the stored table and not by their id, so
rows with a missing or repeated id are judged one by one like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import byte_bpe, decontamination, exact_dedup, language, similar
from candlelake.llm.common import in_places, read_documents, stored
from candlelake.sources.tables import table_path


#: Texts count as a known language down to this share of the least certain labelled text's score.
CERTAINTY = 0.8


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, and that column's name.

    The numbers follow from the files of a stored table and are the same each time it is read.
    """
    name = free_name(docs, "row")
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def one_of_each(docs: DataFrame, row: str, groups: DataFrame) -> DataFrame:
    """Of the numbered ``docs``, the row with the smallest id in each group; ``groups`` has ``row`` and ``group``."""
    ids = docs.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("order"))
    first = ids.join(groups, row).groupBy("group").agg(F.min("order").alias("first"))
    return in_places(docs, F.col(row), first.select(f"first.{row}")).drop(row)


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in no known language, and fill in the language where it is missing.

    These are texts without a letter and those of which the network is clearly less certain
    than of any labelled text. It learns from all labelled texts. If nothing is labelled, every text with a letter stays.
    """
    net = language.fit_all(docs)
    docs = docs.where(language.has_letter("text"))
    if net is None:
        return docs
    found = free_name(docs, "found")
    # judged twice, as that takes less than to store the texts once more
    judged = docs.withColumn(found, language.language_column(net)("text"))
    least = judged.where("lang is not null").agg(F.min(f"{found}.score")).first()[0]
    certain = judged.where(F.col(f"{found}.score") >= CERTAINTY * least)
    return certain.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).drop(found)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest id of equal texts."""
    docs, row = numbered(docs)
    groups = exact_dedup.copy_groups(docs, id_col=row)
    return one_of_each(docs, row, groups.select(F.col("doc_id").alias(row), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share 80 % of their five-word shingles."""
    docs, row = numbered(docs)
    groups = similar.similar_groups(docs, id_col=row)
    return one_of_each(docs, row, groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    docs, row = numbered(docs)
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    leaks = decontamination.contained_items(docs, items, id_col=row).select(F.col("doc_id").alias(row))
    return docs.join(leaks.distinct(), row, "left_anti").drop(row)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number; columns that have these names are replaced."""
    encode = byte_bpe.encode_column(byte_bpe.default_ranks_path())
    coded = docs.withColumn("token_ids", encode(F.coalesce("text", F.lit(""))))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
