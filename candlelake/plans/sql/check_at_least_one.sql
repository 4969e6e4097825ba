-- Kraken series whose trade count is NULL in every landed row.
select _venue_symbol, _granularity, count(*) as n_rows from kraken_ohlc
group by _venue_symbol, _granularity having count(count) = 0
