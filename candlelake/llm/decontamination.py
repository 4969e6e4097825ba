"""Benchmark items inside documents, by a MinHash search for containment.

Items are grouped by size. Each keeps the smallest hashes of its word shingles: one
more than an item of its size may lack while it still counts as contained. A document
that contains the item therefore has at least one of them, however long it is. The
shingles themselves then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import read_documents, stored, text_or_empty
from candlelake.sources.tables import table_path


#: Scripts written without spaces, in which each character counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and layout don't matter."""
    # few texts pass the cheap tests: a character beyond ASCII, and one from where these scripts lie
    may_have = (F.octet_length(text) > F.length(text)) & text.rlike(r"[\x{0E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]")
    spaced = F.when(may_have, F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(parts: Column, length: int, join) -> Column:
    """``join`` of every ``length`` consecutive elements; of all, if there are fewer but some."""
    last = F.size(parts) - length
    whole = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
    return F.when(F.size(parts) > 0, F.transform(whole, lambda i: join([F.get(parts, i + k) for k in range(length)])))


def hashed_shingles(words: str, length: int) -> Column:
    return _runs(F.col(words), length, lambda run: F.xxhash64(*run))


def exact_shingles(words: str, length: int) -> Column:
    return F.array_distinct(_runs(F.col(words), length, lambda run: F.concat_ws(" ", *run)))


def _by_length(lengths: list[int], shingles) -> Column:
    """Each item's shingles of its own ``length``, which is one of ``lengths``."""
    return F.coalesce(*(F.when(F.col("length") == n, shingles("words", n)) for n in lengths))


def sketch_items(items: DataFrame, lengths: list[int], percent: int) -> DataFrame:
    """``item_id, n, key``: the smallest hashes of each item, as many as its size group needs."""
    sized = items.select("item_id", F.array_sort(F.array_distinct(_by_length(lengths, hashed_shingles))).alias("hashes"))
    sized = sized.where("hashes is not null").withColumn("n", F.size("hashes"))
    # groups of sizes from 2^g to 2^(g+1) - 1
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n").cast("double"))) + 1).cast("int") - 1
    missing = F.floor(largest * (100 - percent) / 100).cast("int")
    return sized.select("item_id", "n", F.explode(F.slice("hashes", F.lit(1), missing + 1)).alias("key"))


def contained_items(
    docs: DataFrame, items: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", shortest: int = 3,
) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found``: items of whose shingles a document has ``percent`` or more.

    An item of fewer words than ``length`` is one shingle of its own length. If it has even
    fewer than ``shortest``, it would turn up in clean documents, so it is only found in a
    document that has no other words. In scripts without spaces each character is a word.
    Items and documents without words (or NULL) never match. Rows that repeat an id count
    as one document, or item, if their texts are equal.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), words_of(text_or_empty(item_text_col)).alias("words"))
    own_length = F.when(F.size("words") < shortest, length).otherwise(F.least(F.size("words"), F.lit(length)))
    items = stored(items.where(F.size("words") > 0).distinct().withColumn("length", own_length), "benchmark")
    lengths = sorted(row.length for row in items.select("length").distinct().collect()) or [length]  # at most ``length`` of them
    sketches = stored(sketch_items(items, lengths, percent), "benchmark-sketches")
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))

    # the stored sketches' size decides whether they are broadcast or joined by a shuffle
    every = lambda shingles: F.concat(*(F.coalesce(shingles("words", n), F.array()) for n in lengths)) if len(lengths) > 1 else shingles("words", lengths[0])
    probes = texts.select("doc_id", words_of(F.col("body")).alias("words")).select("doc_id", F.explode(every(hashed_shingles)).alias("key"))
    candidates = stored(probes.join(sketches, "key").select("doc_id", "item_id").distinct(), "benchmark-candidates")

    bodies = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words_of(F.col("body")).alias("words"))
    wanted = items.select("item_id", _by_length(lengths, exact_shingles).alias("wanted"))
    both = candidates.join(wanted, "item_id").join(bodies.select("doc_id", every(exact_shingles).alias("present")), "doc_id")
    found = both.select(
        "doc_id", "item_id", F.size("wanted").alias("n_shingles"), F.size(F.array_intersect("wanted", "present")).alias("n_found")
    )
    return found.where(100 * F.col("n_found") >= percent * F.col("n_shingles")).distinct()


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain which items of the benchmark table."""
    return contained_items(read_documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "benchmark")))
