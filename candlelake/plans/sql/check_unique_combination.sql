-- Raw kraken candle keys landed more than once within one batch.
select time, _venue_symbol, _granularity, _batch_id, count(*) as n_records from kraken_ohlc
group by time, _venue_symbol, _granularity, _batch_id having count(*) > 1
