-- Raw kraken rows whose vwap is empty after trimming spaces.
select time, _venue_symbol, _granularity, _batch_id from kraken_ohlc where trim(vwap) = ''
