-- Tables named like %_ohlc, in name order, unioned and labelled by table.
select 'binance_us_ohlc' as source_table, open_time, open, high, low, close, volume, close_time,
       quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore,
       _venue_symbol, _granularity, _loaded_at, _batch_id,
       cast(null as bigint) as time, cast(null as varchar) as vwap, cast(null as bigint) as count
from binance_us_ohlc
union all
select 'coinbase_ohlc', null, cast(open as varchar), cast(high as varchar), cast(low as varchar),
       cast(close as varchar), cast(volume as varchar), null, null, null, null, null, null,
       _venue_symbol, _granularity, _loaded_at, _batch_id, time, null, null
from coinbase_ohlc
union all
select 'kraken_ohlc', null, open, high, low, close, volume, null, null, null, null, null, null,
       _venue_symbol, _granularity, _loaded_at, _batch_id, time, vwap, count
from kraken_ohlc
