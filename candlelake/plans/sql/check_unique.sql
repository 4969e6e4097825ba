-- Venue symbols held by more than one symbol-map row.
select venue_symbol, count(*) as n_records from venue_pair_map
where venue_symbol is not null group by venue_symbol having count(*) > 1
