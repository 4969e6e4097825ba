-- Per landing batch and venue: rows, distinct candles and series, first landing, forming rows.
with r as ({_raw_keys}),
w as (select *, case granularity when '1m' then 60 when '1h' then 3600 when '1d' then 86400 end as width from r)
select _batch_id, venue, count(*) as rows,
       count(distinct (venue_symbol, granularity, candle_time)) as candles,
       count(distinct (venue_symbol, granularity)) as series,
       min(_loaded_at) as loaded_at,
       count(*) filter (where candle_start + to_seconds(width) > _loaded_at) as forming_rows
from w group by _batch_id, venue
