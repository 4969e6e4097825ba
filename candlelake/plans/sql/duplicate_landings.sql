-- Rows equal in every column landed more than once within one batch.
select 'binance_us' as venue, open_time as candle_time, _venue_symbol, _granularity, _batch_id, count(*) as copies
from binance_us_ohlc
group by open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
         taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore, _venue_symbol, _granularity,
         _loaded_at, _batch_id
having count(*) > 1
union all
select 'coinbase', time, _venue_symbol, _granularity, _batch_id, count(*)
from coinbase_ohlc
group by time, low, high, open, close, volume, _venue_symbol, _granularity, _loaded_at, _batch_id
having count(*) > 1
union all
select 'kraken', time, _venue_symbol, _granularity, _batch_id, count(*)
from kraken_ohlc
group by time, open, high, low, close, vwap, volume, count, _venue_symbol, _granularity, _loaded_at, _batch_id
having count(*) > 1
