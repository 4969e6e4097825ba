-- Payload venues outside the configured venues.
select venue as value, count(*) as n_records from venue_payloads
where venue is not null and venue not in ('binance_us', 'coinbase', 'kraken') group by venue
