-- Coinbase series whose close never changes across landed rows.
select _venue_symbol, _granularity, min(close) as close, count(*) as n_rows from coinbase_ohlc
group by _venue_symbol, _granularity having count(distinct close) = 1
