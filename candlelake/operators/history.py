"""Type-2 history (SCD2) of the symbol map.

A version row carries ``valid_from`` / ``valid_to`` (NULL while open). Applying
a new map state closes the open version of every key whose tracked values
changed (NULL-safe, exact text), opens a new one, inserts new keys and leaves
keys missing from the new state open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.keys import surrogate_key
from candlelake.functions.time import ntz_literal
from candlelake.operators.joins import join_small

KEY_COLUMNS = ["venue", "venue_symbol"]
TRACKED_COLUMNS = ["asset_pair", "base_asset", "quote_asset"]
HISTORY_COLUMNS = ["venue_pair_key", *KEY_COLUMNS, *TRACKED_COLUMNS, "valid_from", "valid_to"]


def pair_key() -> Column:
    return surrogate_key(*KEY_COLUMNS)


def _same(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def empty_history(spark) -> DataFrame:
    schema = ("venue_pair_key string, venue string, venue_symbol string, asset_pair string, base_asset string, "
              "quote_asset string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    return spark.createDataFrame([], schema)


def apply_snapshot(history: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """The history after observing ``current`` (the full map) at time ``as_of``.

    Idempotent: applying the same state again changes nothing.
    """
    as_of_col = (as_of if isinstance(as_of, Column) else ntz_literal(as_of)).cast("timestamp_ntz")
    src = current.select(pair_key().alias("venue_pair_key"), *KEY_COLUMNS, *TRACKED_COLUMNS).alias("s")
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull()).alias("h")
    j = open_rows.join(src, F.col("h.venue_pair_key") == F.col("s.venue_pair_key"), "full")
    has_h, has_s = F.col("h.venue_pair_key").isNotNull(), F.col("s.venue_pair_key").isNotNull()
    same = _same(TRACKED_COLUMNS, "h", "s")

    keep_open = j.where(has_h & (~has_s | same)).select(*[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS])
    changed = j.where(has_h & has_s & ~same)
    close = changed.select(
        *[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS if c != "valid_to"], as_of_col.alias("valid_to")
    )
    opened = j.where(has_s & (~has_h | ~same)).select(
        *[F.col(f"s.{c}").alias(c) for c in ["venue_pair_key", *KEY_COLUMNS, *TRACKED_COLUMNS]],
        as_of_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(keep_open).unionByName(close).unionByName(opened)


def history_from_revisions(edits: DataFrame) -> DataFrame:
    """The whole history in one pass from a table of map revisions (revision, revised_at, map columns).

    Equivalent to applying every revision in order: per key, an appearance
    opens a version when its tracked values differ from the key's previous
    appearance, and a version ends where the next one of its key begins.
    """
    keyed = edits.select(pair_key().alias("venue_pair_key"), "revision", "revised_at", *KEY_COLUMNS,
                         *TRACKED_COLUMNS)
    w = Window.partitionBy("venue_pair_key").orderBy("revision")
    prev = F.lag(F.struct(*TRACKED_COLUMNS)).over(w)
    starts = keyed.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*TRACKED_COLUMNS))
    )
    versions = starts.withColumn("valid_to", F.lead("revised_at").over(w))
    return versions.select("venue_pair_key", *KEY_COLUMNS, *TRACKED_COLUMNS,
                           F.col("revised_at").alias("valid_from"), "valid_to")


def replay_revisions(spark, edits: DataFrame, root: str) -> str:
    """Apply every revision of an edit-history table in order, one table version per revision.

    Version ``<root>/revision=<r>`` holds the history after revision r; a rerun
    of an already-applied revision leaves it unchanged. Returns the last path.
    Revisions are few (the map is hand-kept), so they are listed on the driver.
    """
    revisions = edits.select("revision", "revised_at").distinct().orderBy("revision").collect()
    history = empty_history(spark)
    path = None
    for rev in revisions:
        state = edits.where(F.col("revision") == rev["revision"])
        history = apply_snapshot(history, state, rev["revised_at"])
        path = f"{root}/revision={rev['revision']:06d}"
        history.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
    if path is None:
        path = f"{root}/empty"
        history.write.mode("overwrite").parquet(path)
    return path


def attach_pair_as_of(candles: DataFrame, history: DataFrame) -> DataFrame:
    """Candles with the pair that their symbol was mapped to when they started; unlisted symbols drop out.

    A candle older than its symbol's first version takes the first, one without a start
    the last. A symbol's versions travel as one sorted array (the map is edited by hand, so
    they are few): candles are joined once, by symbol, and none is multiplied.
    """
    version = F.struct("valid_from", *TRACKED_COLUMNS)
    versions = history.groupBy(*KEY_COLUMNS).agg(F.array_sort(F.collect_list(version)).alias("_versions"))
    begun = F.filter("_versions", lambda v: F.coalesce(v["valid_from"] <= F.col("candle_start"), F.lit(True)))
    joined = join_small(candles, versions, KEY_COLUMNS)
    joined = joined.withColumn("_version", F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("_versions", F.lit(0))))
    return joined.withColumns({c: F.col(f"_version.{c}") for c in TRACKED_COLUMNS}).drop("_versions", "_version")
