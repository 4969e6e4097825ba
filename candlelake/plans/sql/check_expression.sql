-- Raw coinbase rows where high >= low is false.
select time, _venue_symbol, _granularity, _batch_id, high, low from coinbase_ohlc where not (high >= low)
