-- Binance symbols whose share of non-NULL closes is outside [0.999, 1].
select _venue_symbol, proportion from (
    select _venue_symbol, count(close) / count(*) as proportion from binance_us_ohlc group by _venue_symbol)
where proportion < 0.999 or proportion > 1
