"""Jobs: each reads a folder of source tables and returns its result DataFrame.

Every job takes ``(spark, source_dir)``. Jobs that publish tables write them
under a fresh folder of the session's checkpoint root and return a DataFrame
read back from what they wrote, so the result survives executor loss and its
lineage is cut at the write.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.numeric import exact_decimal, safe_add, safe_divide
from candlelake.functions.time import ntz_literal
from candlelake.functions.web import url_host, url_parameter, url_path
from candlelake.operators import audit, candle_models, candles, incremental, monitoring, quality, report, reshape, summaries
from candlelake.operators.backfill import plan_requests
from candlelake.operators.difference import diff_counts
from candlelake.operators.episodes import wide_episodes
from candlelake.operators.history import apply_snapshot, attach_pair_as_of, empty_history, history_from_revisions, replay_revisions
from candlelake.operators.incremental import read_fact_table
from candlelake.operators.quality import check_exclusive_ranges
from candlelake.operators.remap import apply_map
from candlelake.operators.reshape import histogram, top_values, unpivot
from candlelake.operators.staging import SERIES_KEY, deduplicate, normalize, stage
from candlelake.plans.builds import latest_in_files, publish_and_test
from candlelake.plans.pipeline import CandlePipeline
from candlelake.session import new_workspace
from candlelake.sources import landing, sinks
from candlelake.sources import payloads as pl
from candlelake.sources.seeds import load_pair_map
from candlelake.sources.tables import folder_tables, path_exists, read_raw, read_table
from candlelake.sources.venues import PAIR_MAP_COLUMNS, VENUES
from candlelake.streaming.sources import stream_path
from candlelake.streaming.candles import default_raw_sources, run_until_caught_up, start_candle_stream
from candlelake.streaming.landings import HourlyLandings
from candlelake.streaming.payloads import read_report, start_payload_stream


def _pipeline(spark: SparkSession, source_dir: str) -> CandlePipeline:
    return CandlePipeline.from_folder(spark, source_dir)


def _raw_venue(spark: SparkSession, source_dir: str, venue: str) -> DataFrame:
    return read_table(spark, source_dir, VENUES[venue].raw_table)


# ---------------------------------------------------------------- staging layers

def stage_binance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw binance_us candles on the shared layout, latest copy per key (a view)."""
    return sinks.publish_view(stage(_raw_venue(spark, source_dir, "binance_us"), "binance_us"), "stg_binance_us__ohlc")


def stage_coinbase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw coinbase candles on the shared layout, latest copy per key (a view)."""
    return sinks.publish_view(stage(_raw_venue(spark, source_dir, "coinbase"), "coinbase"), "stg_coinbase__ohlc")


def stage_kraken(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw kraken candles on the shared layout, latest copy per key (a view)."""
    return sinks.publish_view(stage(_raw_venue(spark, source_dir, "kraken"), "kraken"), "stg_kraken__ohlc")


def unioned_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staged venues stacked with their canonical pair; unmapped symbols dropped (a view)."""
    return sinks.publish_view(_pipeline(spark, source_dir).unioned(), "int_ohlc__unioned")


# ---------------------------------------------------------------- fact and marts

def build_fact(spark: SparkSession, pipeline: CandlePipeline, purpose: str = "fct_ohlc_candles") -> str:
    """Full refresh of the candle fact into a new folder; returns its path."""
    path = new_workspace(spark, purpose)
    sinks.full_refresh_fact(pipeline.fact(), path)
    return path


def candle_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the keyed candle fact, written partitioned by candle date."""
    path = build_fact(spark, _pipeline(spark, source_dir))
    return sinks.read_fact(spark, path)


def candles_as_mapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The candle fact with each candle mapped as the symbol map stood when it started, whatever was remapped since."""
    history = history_from_revisions(read_table(spark, source_dir, "pair_map_edits"))
    staged = _pipeline(spark, source_dir).staged_all()
    return candles.key_candles(attach_pair_as_of(staged, history))


def settled_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-refresh fact minus each series' newest (still forming) candle."""
    return _pipeline(spark, source_dir).settled()


def venue_dislocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-venue close spread per pair, granularity and candle; overwrites the mart.

    The mart is planned straight from the raw tables (the fact layer stays
    lazy), so one job scans, stages, maps and aggregates before the write.
    """
    mart = _pipeline(spark, source_dir).dislocation()
    path = new_workspace(spark, "fct_venue_dislocation")
    sinks.overwrite_table(mart, path)
    return spark.read.parquet(path)


def spread_by_quote_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cross-venue spread of settled candles, apart for every real quote asset."""
    return candles.spread_by_quote_asset(_pipeline(spark, source_dir).settled())


def candle_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change of each settled close against the candle just before it, per venue series."""
    return candle_models.candle_returns(_pipeline(spark, source_dir).settled())


def venue_lead_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which venue moves first: correlation of two venues' returns, one shifted by up to three candles."""
    path = new_workspace(spark, "candle-returns")
    sinks.overwrite_table(candle_returns(spark, source_dir), path)
    return candle_models.venue_lead_lag(spark.read.parquet(path))


def dislocation_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of candles with a spread of 5 basis points or more: how long, how wide, and between which venues."""
    return wide_episodes(_pipeline(spark, source_dir).settled(), min_bps=5)


def rollup_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly and daily candles built from settled finer ones, to compare venues that land different widths."""
    return candle_models.rollup_candles(_pipeline(spark, source_dir).settled())


def candle_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candle's values over its landings, to see the market as it was known at any past time."""
    return candle_models.candle_history(_pipeline(spark, source_dir).normalized_all())


def repaired_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candles whose latest landing is faulty, replaced or quarantined; writes the repaired staging and the quarantine."""
    root = new_workspace(spark, "repaired-candles")
    sinks.overwrite_table(candle_models.judged_candles(_pipeline(spark, source_dir).normalized_all()), f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    sinks.overwrite_table(candle_models.repaired_staging(judged), f"{root}/staged")
    repairs = candle_models.repairs(judged)
    sinks.overwrite_table(repairs.where("outcome = 'quarantined'"), f"{root}/quarantine")
    return repairs


def peg_adjusted_dislocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-venue spread with USDT closes converted to USD at the rate the market implies."""
    path = new_workspace(spark, "closes-by-peg")
    sinks.overwrite_table(candle_models.closes_by_peg(_pipeline(spark, source_dir).settled()), path)
    return candle_models.peg_adjusted_dislocation(spark.read.parquet(path))


def venue_close_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each venue's settled close against the cross-venue mean, in basis points."""
    return candles.venue_close_deviation(_pipeline(spark, source_dir).settled())


def cross_venue_volume_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume per pair and candle across venues, a venue with no volume counting 0."""
    wide = candles.volume_by_venue(_pipeline(spark, source_dir).unioned(), list(VENUES), absent_as_zero=False)
    total = safe_add(*VENUES).cast("decimal(38,18)")
    return wide.select(*candles.DISLOCATION_KEY, *VENUES, total.alias("total_volume"))


def venue_volume_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume per pair and candle with one column per venue; absent venues give 0."""
    wide = candles.volume_by_venue(_pipeline(spark, source_dir).unioned(), list(VENUES), absent_as_zero=True)
    return wide.select(*candles.DISLOCATION_KEY, *VENUES)


def flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart did the venues close in each settled candle? (lazy, nothing written)"""
    return _pipeline(spark, source_dir).dislocation().select(*candles.DISLOCATION_COLUMNS)


def daily_spread_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spread statistics per pair and granularity from the dislocation mart."""
    mart = _pipeline(spark, source_dir).dislocation()
    return mart.groupBy("asset_pair", "granularity", F.to_date("candle_start").alias("day")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.avg("spread_bps").alias("mean_spread_bps"),
        F.max("spread_bps").alias("max_spread_bps"),
        F.max("spread_abs").alias("max_spread_abs"),
        F.sum("total_volume").cast("decimal(38,18)").alias("total_volume"),
    )


def spread_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per pair and granularity: candles, comparable settled candles, mean and max spread.

    The fact is written once (full refresh) and both the candle counts and the
    dislocation statistics read it, so staging runs a single time.
    """
    fact = candle_fact(spark, source_dir)
    counts = fact.groupBy("asset_pair", "granularity").agg(F.count(F.lit(1)).alias("candles"))
    mart = candles.venue_dislocation(candles.settled_candles(fact))
    stats = mart.groupBy("asset_pair", "granularity").agg(
        F.count(F.lit(1)).alias("comparable_candles"),
        F.avg("spread_bps").alias("mean_spread_bps"),
        F.max("spread_bps").alias("max_spread_bps"),
    )
    out = counts.join(stats, ["asset_pair", "granularity"], "left")
    return out.select("asset_pair", "granularity", "candles",
                      F.coalesce("comparable_candles", F.lit(0).cast("bigint")).alias("comparable_candles"),
                      "mean_spread_bps", "max_spread_bps")


def spread_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of spread_bps per pair and granularity (GK sketch per group)."""
    mart = _pipeline(spark, source_dir).dislocation().where(F.col("spread_bps").isNotNull())
    q = F.percentile_approx("spread_bps", [0.5, 0.9, 0.99], 10000)
    agg = mart.groupBy("asset_pair", "granularity").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "asset_pair", "granularity", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def spread_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dislocation rows per granularity in 20 equal 5 bps buckets over [0, 100)."""
    mart = _pipeline(spark, source_dir).dislocation()
    return histogram(mart, "spread_bps", 0, 100, 20, group_by=["granularity"])


def top_symbol_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly binance closes per candle start, one column for each of the 10 most landed symbols."""
    symbols = [row.venue_symbol for row in top_symbols(spark, source_dir).collect() if row.venue_symbol is not None]
    hourly = _raw_venue(spark, source_dir, "binance_us").where((F.col("_granularity") == "1h") & F.col("_venue_symbol").isin(symbols))
    columns = {symbol: symbol for symbol in symbols}
    return reshape.pivot(stage(hourly, "binance_us"), "candle_start", "venue_symbol", columns, "max", then_value=F.col("close"), else_value=None)


# ---------------------------------------------------------------- landing monitors

def _raw(spark: SparkSession, source_dir: str):
    return read_raw(spark, source_dir)


def batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing batch and venue: rows, candles, series, landing time, forming rows."""
    return monitoring.batch_summary(_raw(spark, source_dir))


def duplicate_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate rows inside one landing batch."""
    return monitoring.duplicate_landings(_raw(spark, source_dir))


def late_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: rows landed more than a day after their candle closed."""
    return monitoring.late_landings(_raw(spark, source_dir))


def restated_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candles landed with more than one distinct set of values."""
    return monitoring.restated_candles(_raw(spark, source_dir))


def unmapped_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols landing candles without a symbol-map entry."""
    return monitoring.unmapped_symbols(_raw(spark, source_dir), read_table(spark, source_dir, "venue_pair_map"))


def landing_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the pulls of the last seven days overlap and how old their candles are, from stored daily summaries."""
    path = new_workspace(spark, "landing-summaries")
    sinks.overwrite_table(summaries.daily_summaries(_raw(spark, source_dir)), path)
    return summaries.trailing_overlap(spark.read.parquet(path))


def distinct_candle_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows and estimated distinct candles per venue."""
    return monitoring.distinct_candle_estimate(_raw(spark, source_dir))


def series_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged series: span, candles present and expected, missing count."""
    return monitoring.series_coverage(_pipeline(spark, source_dir).candle_keys())


def missing_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged candles that do not follow their predecessor by one width."""
    p = _pipeline(spark, source_dir)
    return monitoring.missing_candles(p.candle_keys(), keys=p.landed_keys())


def missing_candle_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every expected candle start absent from its staged series, one row each (for backfill requests)."""
    p = _pipeline(spark, source_dir)
    return monitoring.missing_candle_starts(monitoring.missing_candles(p.candle_keys(), keys=p.landed_keys()))


def backfill_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest venue requests that fetch every missing candle within each venue's request limit."""
    return plan_requests(missing_candles(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged candles whose (venue, venue_symbol) has no symbol-map row: the rows the inner join drops."""
    p = _pipeline(spark, source_dir)
    return quality.check_relationships(p.landed_keys(), p.pair_map, ["venue", "venue_symbol"]).distinct()


def ohlc_invariant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per venue: staged candles breaking each OHLC invariant, as pass/fail rows."""
    p = _pipeline(spark, source_dir)
    return report.ohlc_invariant_report({v: p.staged(v) for v in VENUES})


def top_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most landed binance symbols among hourly rows, ranked."""
    raw = _raw_venue(spark, source_dir, "binance_us").select(F.col("_venue_symbol").alias("venue_symbol"), "_granularity")
    return top_values(raw, "venue_symbol", max_records=10, where="_granularity = '1h'")


# ---------------------------------------------------------------- table transforms

def select_except(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw binance columns except ignore, close_time and _batch_id, renamed bn_<name>_raw."""
    return reshape.select_except(_raw_venue(spark, source_dir, "binance_us"), ["IGNORE", "Close_Time", "_BATCH_ID"], "bn_", "_raw")


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw kraken rows with every empty string turned into NULL."""
    return reshape.blank_to_null(_raw_venue(spark, source_dir, "kraken"))


def ohlc_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged coinbase candles unpivoted to one row per candle and measure."""
    staged = stage(_raw_venue(spark, source_dir, "coinbase"), "coinbase")
    return unpivot(staged, "decimal(38,18)", exclude=["venue_symbol", "granularity", "candle_start"],
                   remove=["venue", "_loaded_at", "_batch_id"])


def union_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three raw tables over the superset of their columns, labelled by table."""
    raw = _raw(spark, source_dir)
    return reshape.union_relations([(VENUES[v].raw_table, raw[v]) for v in VENUES], source_column_name="source_table")


def union_by_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table named like '%_ohlc' among the folder's tables, unioned and labelled."""
    names = reshape.like_names(folder_tables(spark, source_dir), "%_ohlc")
    return reshape.union_relations([(n, read_table(spark, source_dir, n)) for n in names], source_column_name="source_table")


def latest_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision row of every symbol in the map's edit history."""
    edits = read_table(spark, source_dir, "pair_map_edits")
    return deduplicate(edits, ["venue", "venue_symbol"], [F.col("revision").desc()])


def seed_pair_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hand-kept symbol map loaded as typed strings and written as a table."""
    path = new_workspace(spark, "venue_pair_map")
    sinks.overwrite_table(load_pair_map(spark, f"{source_dir.rstrip('/')}/venue_pair_map.parquet"), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- per-row enrichments

def url_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host (with port) of every payload's request URL."""
    p = read_table(spark, source_dir, "venue_payloads")
    return p.select("file_path", url_host("request_url").alias("url_host"))


def url_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path of every payload's request URL, no leading slash or query."""
    p = read_table(spark, source_dir, "venue_payloads")
    return p.select("file_path", url_path("request_url").alias("url_path"))


def url_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'interval' parameter of every payload's request URL."""
    p = read_table(spark, source_dir, "venue_payloads")
    return p.select("file_path", url_parameter("request_url", "interval").alias("param_value"))


def maker_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binance maker-side volume per raw row: volume minus taker-buy volume, exact."""
    raw = _raw_venue(spark, source_dir, "binance_us")
    v = F.coalesce(exact_decimal("volume"), F.lit(0)).cast("decimal(37,18)")
    t = F.coalesce(exact_decimal("taker_buy_base_asset_volume"), F.lit(0)).cast("decimal(37,18)")
    return raw.select("open_time", "_venue_symbol", "_granularity", "_batch_id",
                      (v - t).cast("decimal(38,18)").alias("maker_volume"))


def implied_average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binance quote volume over base volume per raw row; NULL on zero or missing volume."""
    raw = _raw_venue(spark, source_dir, "binance_us")
    price = safe_divide(F.col("quote_asset_volume").cast("double"), F.col("volume").cast("double"))
    return raw.select("open_time", "_venue_symbol", "_granularity", "_batch_id", price.alias("avg_price"))


# ---------------------------------------------------------------- data tests

_ROW_ID = ["_venue_symbol", "_granularity", "_batch_id"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw coinbase rows whose close is NULL."""
    return quality.check_not_null(_raw_venue(spark, source_dir, "coinbase"), "close", ["time", *_ROW_ID])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue symbols held by more than one symbol-map row."""
    return quality.check_unique(read_table(spark, source_dir, "venue_pair_map"), "venue_symbol")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload venues outside the configured venues."""
    return quality.check_accepted_values(read_table(spark, source_dir, "venue_payloads"), "venue", list(VENUES))


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw kraken candle keys landed more than once within one batch."""
    return quality.check_unique_combination(_raw_venue(spark, source_dir, "kraken"), ["time", *_ROW_ID])


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw coinbase rows where high >= low is false."""
    return quality.check_expression(_raw_venue(spark, source_dir, "coinbase"), "high >= low", ["time", *_ROW_ID, "high", "low"])


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw coinbase rows with a negative volume."""
    return quality.check_range(_raw_venue(spark, source_dir, "coinbase"), "volume", min_value=0, select=["time", *_ROW_ID, "volume"])


def check_forbidden_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values '' and '1' of the binance ignore field."""
    return quality.check_forbidden_values(_raw_venue(spark, source_dir, "binance_us"), "ignore", ["", "1"])


def check_at_least_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kraken series whose trade count is NULL in every landed row."""
    return quality.check_at_least_one(_raw_venue(spark, source_dir, "kraken"), "count", ["_venue_symbol", "_granularity"])


def check_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coinbase series whose close never changes (a stale feed)."""
    return quality.check_not_constant(_raw_venue(spark, source_dir, "coinbase"), "close", ["_venue_symbol", "_granularity"])


def check_not_empty_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw kraken rows whose vwap is empty after trimming."""
    return quality.check_not_empty_string(_raw_venue(spark, source_dir, "kraken"), "vwap", select=["time", *_ROW_ID])


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binance symbols whose non-NULL close share is outside [0.999, 1]."""
    return quality.check_not_null_proportion(_raw_venue(spark, source_dir, "binance_us"), "close", 0.999, 1.0, ["_venue_symbol"])


def last_revision(edits: DataFrame) -> DataFrame:
    """The map as of its latest revision: rows of the greatest revision number."""
    latest = edits.agg(F.max("revision").alias("revision"))
    return edits.join(latest, "revision", "left_semi")


def check_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows where the current symbol map and the last revision of its history differ."""
    current = read_table(spark, source_dir, "venue_pair_map").select(*PAIR_MAP_COLUMNS)
    last = last_revision(read_table(spark, source_dir, "pair_map_edits")).select(*PAIR_MAP_COLUMNS)
    return quality.check_equality(current, last)


def check_equal_rowcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coinbase symbol: staged candles against candle-fact rows (strict)."""
    counts = _pipeline(spark, source_dir).symbol_counts().where("venue = 'coinbase'")
    sides = counts.select("venue_symbol", F.col("staged").alias("count_a"), F.col("fact").alias("count_b"))
    return quality.unequal_counts(sides, strict=True)


def check_fewer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per venue: the candle fact must have fewer rows than the raw table."""
    counts = _pipeline(spark, source_dir).symbol_counts().groupBy("venue")
    return quality.counts_not_fewer(counts.agg(F.sum("fact").alias("count_a"), F.sum("landed").alias("count_b")))


def check_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue symbols whose candle count differs between the fact and staging."""
    counts = _pipeline(spark, source_dir).symbol_counts().groupBy("venue_symbol")
    sides = counts.agg(F.sum("fact").alias("count_a"), F.sum("staged").alias("count_b"))
    return quality.unequal_cardinality(sides, "venue_symbol")


def check_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged series whose newest candle is older than two hours before 2026-06-01."""
    as_of = ntz_literal(datetime(2026, 6, 1))
    landed = _pipeline(spark, source_dir).landed_keys()
    return quality.check_recency(landed, "candle_start", "hour", 2, as_of, group_by=["venue", "venue_symbol", "granularity"])


# ---------------------------------------------------------------- payload ingest

# Fixed clock and run id of the registered landing jobs, so reruns land identical rows.
LANDING_RUN_TIME = "2026-06-01 00:00:00"
LANDING_RUN_ID = "00000000-0000-4000-8000-000000000001"


def _payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "venue_payloads")


def payload_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payload file: accepted or rejected, candles carried, and why it was rejected."""
    return pl.load_report(pl.validate(_payloads(spark, source_dir)))


def _land_one(spark: SparkSession, source_dir: str, venue: str) -> DataFrame:
    root = new_workspace(spark, "raw")
    run_time = ntz_literal(LANDING_RUN_TIME)
    landing.land_payloads(spark, _payloads(spark, source_dir), root, run_time, LANDING_RUN_ID, venues=[venue])
    return landing.read_raw_table(spark, root, venue)


def land_binance_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode accepted binance_us payloads and append them to a new raw binance table."""
    return _land_one(spark, source_dir, "binance_us")


def land_coinbase_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode accepted coinbase payloads exactly and append them to a new raw coinbase table."""
    return _land_one(spark, source_dir, "coinbase")


def land_kraken_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unwrap accepted kraken envelopes and append their candles to a new raw kraken table."""
    return _land_one(spark, source_dir, "kraken")


# ---------------------------------------------------------------- incremental fact

# Default scenario of the incremental jobs: the target is the fact as it stood
# with the rows landed before the cutoff, then one run with a 3-hour lookback.
DEFAULT_CUTOFF = "2026-05-01 00:00:00"
DEFAULT_LOOKBACK_HOURS = 3


def _cutoff_ts(cutoff: str):
    return datetime.fromisoformat(cutoff)


def _target_before(spark: SparkSession, p: CandlePipeline, cutoff: str, purpose: str) -> str:
    """Build the fact from rows landed before ``cutoff`` into a new folder."""
    early = p.where_raw(lambda v: F.col("_loaded_at") < ntz_literal(cutoff))
    return build_fact(spark, early, purpose)


def run_incremental(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                    lookback_hours: float = DEFAULT_LOOKBACK_HOURS, per_series: bool = False) -> str:
    """Target from rows before the cutoff, then one incremental run over all rows; returns the fact path."""
    p = _pipeline(spark, source_dir)
    path = _target_before(spark, p, cutoff, "fct_ohlc_candles")
    work = new_workspace(spark, "fct_ohlc_candles-merge")
    if per_series:
        incremental.refresh_per_series(spark, p, path, work, lookback_hours)
    else:
        incremental.refresh(spark, p, path, work, lookback_hours)
    return path


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental refresh with one global lookback bound; only touched dates are rewritten."""
    return sinks.read_fact(spark, run_incremental(spark, source_dir))


def incremental_run_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental refresh with a lookback bound per series."""
    return sinks.read_fact(spark, run_incremental(spark, source_dir, per_series=True))


def incremental_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final fact after replaying every landing batch as its own incremental run.

    The fact of every run is stored, as one table of fact rows with the runs that
    added and replaced them; ``incremental.fact_after_run`` filters out any of them.
    """
    path = new_workspace(spark, "fct_ohlc_candles-replay")
    versions = incremental.fact_versions(_pipeline(spark, source_dir), DEFAULT_LOOKBACK_HOURS)
    dated = candles.with_candle_date(versions).hint("rebalance", sinks.FACT_PARTITION)
    dated.write.partitionBy(sinks.FACT_PARTITION).mode("append").parquet(path)
    return incremental.fact_after_run(spark.read.parquet(path))


def fact_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows only in the incremental build and only in the full refresh."""
    left = incremental_run(spark, source_dir)
    right = candle_fact(spark, source_dir)
    return diff_counts(left, right, key=["ohlc_key"])


def lookback_skipped_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series whose candles the global lookback bound leaves stale after an incremental run."""
    inc = incremental_run(spark, source_dir)
    full = candle_fact(spark, source_dir)
    stale = full.subtract(inc).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("stale_candles"))
    newest = full.groupBy(*SERIES_KEY).agg(F.max("candle_start").alias("newest_candle"))
    return stale.join(newest, SERIES_KEY, "inner")


def verify_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the incremental fact: rerun idempotence, restatement, equality with a full refresh."""
    return audit.verify_incremental(spark, _pipeline(spark, source_dir), cutoff=_cutoff_ts(DEFAULT_CUTOFF),
                  lookback_hours=DEFAULT_LOOKBACK_HOURS)


# ---------------------------------------------------------------- symbol-map history

def snapshot_pair_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the symbol map, one new table version per replayed revision."""
    root = new_workspace(spark, "snap_asset_pair")
    path = replay_revisions(spark, read_table(spark, source_dir, "pair_map_edits"), root)
    return spark.read.parquet(path)


def snapshot_ranges_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of the symbol-map history that overlap or leave a gap within their key."""
    history = snapshot_pair_map(spark, source_dir)
    bounded = history.withColumn(
        "_upper", F.coalesce(F.col("valid_to"), ntz_literal("9999-12-31 00:00:00"))
    )
    bad = check_exclusive_ranges(bounded, "valid_from", "_upper", partition_by="venue_pair_key",
                                 gaps="not_allowed", zero_length_range_allowed=False)
    return bad.select("venue_pair_key", "lower_bound", "upper_bound")


def apply_map_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fact built with the first revision of the symbol map, brought to the current one; returns the rows that change."""
    edits = read_table(spark, source_dir, "pair_map_edits")
    first = edits.agg(F.min("revision")).first()[0]
    current = _pipeline(spark, source_dir)
    old = CandlePipeline(current.raw, edits.where(F.col("revision") == first).select(*PAIR_MAP_COLUMNS))
    return apply_map(spark, current, build_fact(spark, old), new_workspace(spark, "map-edits"))


# ---------------------------------------------------------------- streams

STREAM_BATCH = 1 << 30  # bytes of input in one micro-batch


def _stream_fact(spark: SparkSession, source_dir: str, with_mart: bool) -> tuple[str, str | None]:
    root = new_workspace(spark, "stream-candles")
    fact_path, mart_path = f"{root}/fct_ohlc_candles", (f"{root}/fct_venue_dislocation" if with_mart else None)
    pair_map = read_table(spark, source_dir, "venue_pair_map")
    # the second start resumes from the checkpoint and must find nothing new
    for _ in range(2):
        q = start_candle_stream(spark, default_raw_sources(source_dir), pair_map, fact_path,
                                f"{root}/_checkpoint", f"{root}/_work", mart_path, max_bytes_per_trigger=STREAM_BATCH)
        run_until_caught_up(q)
    return fact_path, mart_path


def stream_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The candle fact maintained from the raw tables read as streams, last write wins."""
    fact_path, _ = _stream_fact(spark, source_dir, with_mart=False)
    return read_fact_table(spark, fact_path).select(*candles.FACT_COLUMNS)


def stream_dislocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dislocation mart kept current while raw candles stream in."""
    _, mart_path = _stream_fact(spark, source_dir, with_mart=True)
    if not path_exists(spark, mart_path):  # no candle was seen on two venues
        return candles.venue_dislocation(spark.createDataFrame([], _fact_ddl())).select(*candles.DISLOCATION_COLUMNS)
    return spark.read.parquet(mart_path).select(*candles.DISLOCATION_COLUMNS)


def _fact_ddl() -> str:
    return ("ohlc_key string, venue string, venue_symbol string, asset_pair string, base_asset string, "
            "quote_asset string, granularity string, candle_start timestamp_ntz, open decimal(38,18), "
            "high decimal(38,18), low decimal(38,18), close decimal(38,18), volume decimal(38,18), "
            "_loaded_at timestamp_ntz, _batch_id string")


def stream_payload_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload files landed as a stream into the raw tables; returns the per-file report."""
    root = new_workspace(spark, "stream-payloads")
    for _ in range(2):
        q = start_payload_stream(spark, stream_path(source_dir, "venue_payloads"), f"{root}/raw", f"{root}/report",
                                 f"{root}/_checkpoint", max_bytes_per_trigger=STREAM_BATCH)
        run_until_caught_up(q)
    return read_report(spark, f"{root}/report")


def stream_hourly_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per venue and hour of candles: the rows and candles landed before the lookback had passed."""
    stream = HourlyLandings(spark, default_raw_sources(source_dir), new_workspace(spark, "hourly-landings"))
    stream.run()
    stream.finish()  # resumes from the checkpoint
    return stream.hours()


# ---------------------------------------------------------------- full build

BUILD_TIME = "2026-06-01 00:00:00"


def _built_map(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The symbol map loaded from its file and published as a table of this build."""
    sinks.overwrite_table(load_pair_map(spark, f"{source_dir.rstrip('/')}/venue_pair_map.parquet"), f"{root}/venue_pair_map")
    return sinks.publish_view(spark.read.parquet(f"{root}/venue_pair_map"), "venue_pair_map")


def build_and_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build: map, staging and intermediate views, fact, mart, map snapshot, and every declared test.

    Returns the test report (table_name, check_name, failures, status).
    """
    root = new_workspace(spark, "build")
    pair_map = _built_map(spark, source_dir, root)
    snapshot = apply_snapshot(empty_history(spark), pair_map, ntz_literal(BUILD_TIME))
    sinks.overwrite_table(snapshot, f"{root}/snap_asset_pair")
    return publish_and_test(spark, CandlePipeline(read_raw(spark, source_dir), pair_map).staged_all(), pair_map, root)


def payloads_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run from a backlog of payload files: land each, stage, map, build and test; returns the candle fact.

    Every file counts as landed when it was fetched. Beside the fact, the run stores the raw
    tables, the rejected files with reasons, the dislocation mart and the test report.
    """
    root = new_workspace(spark, "payload-run")
    raw = landing.land_each_file(spark, _payloads(spark, source_dir), f"{root}/raw")
    copies = reduce(DataFrame.unionByName, [normalize(rows, venue, keep=[landing.FILE_ROW]) for venue, rows in raw.items()])
    publish_and_test(spark, latest_in_files(copies, landing.FILE_ROW), _built_map(spark, source_dir, root), root)
    return sinks.read_fact(spark, f"{root}/fct_ohlc_candles")
