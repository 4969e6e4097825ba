-- Per series: rows landed more than a day after their candle closed, and the worst delay.
with r as ({_raw_keys}),
e as (select *, candle_start + to_seconds(case granularity when '1m' then 60 when '1h' then 3600
                                                       when '1d' then 86400 end) as candle_end
      from r where candle_start is not null),
l as (select *, cast(floor((epoch_us(_loaded_at) - epoch_us(candle_end)) / 1000000.0) as bigint) as lag
      from e where candle_end is not null)
select venue, venue_symbol, granularity, count(*) as late_rows, max(lag) as max_lag_seconds
from l where lag > 86400 group by venue, venue_symbol, granularity
