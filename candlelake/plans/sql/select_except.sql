-- Raw binance columns except ignore, close_time and _batch_id, renamed with a prefix and suffix.
select open_time as bn_open_time_raw, open as bn_open_raw, high as bn_high_raw, low as bn_low_raw,
       close as bn_close_raw, volume as bn_volume_raw, quote_asset_volume as bn_quote_asset_volume_raw,
       number_of_trades as bn_number_of_trades_raw,
       taker_buy_base_asset_volume as bn_taker_buy_base_asset_volume_raw,
       taker_buy_quote_asset_volume as bn_taker_buy_quote_asset_volume_raw,
       _venue_symbol as bn__venue_symbol_raw, _granularity as bn__granularity_raw, _loaded_at as bn__loaded_at_raw
from binance_us_ohlc
