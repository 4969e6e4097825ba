-- Raw coinbase rows whose close is NULL.
select time, _venue_symbol, _granularity, _batch_id from coinbase_ohlc where close is null
