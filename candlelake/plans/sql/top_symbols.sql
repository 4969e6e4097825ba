-- The 10 most landed binance symbols among hourly rows.
select _venue_symbol as venue_symbol, count(*) as row_count,
       cast(row_number() over (order by count(*) desc, _venue_symbol) as integer) as rank
from binance_us_ohlc where _granularity = '1h'
group by _venue_symbol order by row_count desc, venue_symbol limit 10
