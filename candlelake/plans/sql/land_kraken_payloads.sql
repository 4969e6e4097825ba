-- Candles of accepted kraken envelopes in the raw kraken layout, with the landing run's audit values.
with v as ({_payload_validation}),
a as (select venue_symbol, granularity, unnest(cast(candles as json[])) as e
      from v where reason is null and venue = 'kraken')
select cast(json_extract(e, '$[0]') as bigint) as time, json_extract_string(e, '$[1]') as open,
       json_extract_string(e, '$[2]') as high, json_extract_string(e, '$[3]') as low,
       json_extract_string(e, '$[4]') as close, json_extract_string(e, '$[5]') as vwap,
       json_extract_string(e, '$[6]') as volume, cast(json_extract(e, '$[7]') as bigint) as count,
       venue_symbol as _venue_symbol, granularity as _granularity,
       timestamp '2026-06-01 00:00:00' as _loaded_at, '00000000-0000-4000-8000-000000000001' as _batch_id
from a
