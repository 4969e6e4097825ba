    select 'binance_us' as venue, _venue_symbol as venue_symbol, _granularity as granularity,
           make_timestamp(open_time * 1000) as candle_start,
           cast(open as decimal(38,18)) as open, cast(high as decimal(38,18)) as high,
           cast(low as decimal(38,18)) as low, cast(close as decimal(38,18)) as close,
           cast(volume as decimal(38,18)) as volume, _loaded_at, _batch_id
    from raw_b
    union all
    select 'coinbase', _venue_symbol, _granularity, make_timestamp(time * 1000000),
           open, high, low, close, volume, _loaded_at, _batch_id
    from raw_c
    union all
    select 'kraken', _venue_symbol, _granularity, make_timestamp(time * 1000000),
           cast(open as decimal(38,18)), cast(high as decimal(38,18)), cast(low as decimal(38,18)),
           cast(close as decimal(38,18)), cast(volume as decimal(38,18)), _loaded_at, _batch_id
    from raw_k
