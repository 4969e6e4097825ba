-- Candles of accepted coinbase payloads, numbers taken from their JSON text so no digit is lost.
with v as ({_payload_validation}),
a as (select venue_symbol, granularity,
             string_split(unnest(regexp_extract_all(body, '\[([^\[\]]*)\]', 1)), ',') as f
      from v where reason is null and venue = 'coinbase')
select cast(trim(f[1]) as bigint) as time,
       cast(nullif(trim(f[2]), 'null') as decimal(38,18)) as low,
       cast(nullif(trim(f[3]), 'null') as decimal(38,18)) as high,
       cast(nullif(trim(f[4]), 'null') as decimal(38,18)) as open,
       cast(nullif(trim(f[5]), 'null') as decimal(38,18)) as close,
       cast(nullif(trim(f[6]), 'null') as decimal(38,18)) as volume,
       venue_symbol as _venue_symbol, granularity as _granularity,
       timestamp '2026-06-01 00:00:00' as _loaded_at, '00000000-0000-4000-8000-000000000001' as _batch_id
from a
