    select 'binance_us' as venue, _venue_symbol as venue_symbol, _granularity as granularity,
           open_time as candle_time, make_timestamp(open_time * 1000) as candle_start, _loaded_at, _batch_id
    from binance_us_ohlc
    union all
    select 'coinbase', _venue_symbol, _granularity, time, make_timestamp(time * 1000000), _loaded_at, _batch_id
    from coinbase_ohlc
    union all
    select 'kraken', _venue_symbol, _granularity, time, make_timestamp(time * 1000000), _loaded_at, _batch_id
    from kraken_ohlc
