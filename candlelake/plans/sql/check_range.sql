-- Raw coinbase rows with a negative volume.
select time, _venue_symbol, _granularity, _batch_id, volume from coinbase_ohlc where volume < 0
