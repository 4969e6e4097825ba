-- Symbols landing candles without a symbol-map row.
with r as ({_raw_keys}),
o as (select * from r where not exists (
        select 1 from venue_pair_map m where m.venue = r.venue and m.venue_symbol = r.venue_symbol))
select venue, venue_symbol, count(*) as raw_rows, count(distinct (granularity, candle_time)) as candle_keys,
       min(candle_start) as first_candle, max(candle_start) as last_candle
from o group by venue, venue_symbol
