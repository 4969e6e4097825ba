-- Binance quote volume over base volume per raw row.
select open_time, _venue_symbol, _granularity, _batch_id,
       case when cast(volume as double) <> 0
            then cast(quote_asset_volume as double) / cast(volume as double) end as avg_price
from binance_us_ohlc
