-- Binance maker-side volume per raw row, NULL counted as zero.
select open_time, _venue_symbol, _granularity, _batch_id,
       coalesce(cast(volume as decimal(38,18)), 0) - coalesce(cast(taker_buy_base_asset_volume as decimal(38,18)), 0)
         as maker_volume
from binance_us_ohlc
