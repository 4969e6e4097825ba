-- Every landed copy of every candle on the shared columns (no deduplication).
with raw_b as (select * from binance_us_ohlc),
     raw_c as (select * from coinbase_ohlc),
     raw_k as (select * from kraken_ohlc)
{_normalized_rows}
