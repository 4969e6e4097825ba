-- Raw kraken rows with every empty string turned into NULL.
select time, nullif(open, '') as open, nullif(high, '') as high, nullif(low, '') as low,
       nullif(close, '') as close, nullif(vwap, '') as vwap, nullif(volume, '') as volume, count,
       nullif(_venue_symbol, '') as _venue_symbol, nullif(_granularity, '') as _granularity, _loaded_at,
       nullif(_batch_id, '') as _batch_id
from kraken_ohlc
