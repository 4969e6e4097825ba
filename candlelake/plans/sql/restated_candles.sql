-- Candle keys landed with more than one distinct set of values.
with n as ({normalized_candles}),
v as (select venue, venue_symbol, granularity, candle_start, count(*) as c,
             min(_loaded_at) as f, max(_loaded_at) as l
      from n group by venue, venue_symbol, granularity, candle_start, open, high, low, close, volume)
select venue, venue_symbol, granularity, candle_start, count(*) as versions, cast(sum(c) as bigint) as landings,
       min(f) as first_loaded, max(l) as last_loaded
from v group by venue, venue_symbol, granularity, candle_start having count(*) > 1
