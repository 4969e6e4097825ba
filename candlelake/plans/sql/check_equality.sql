-- Rows where the current symbol map and the last revision of its history differ.
with a as (select venue, venue_symbol, asset_pair, base_asset, quote_asset from venue_pair_map),
     b as ({_last_revision})
select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
union all
select 'b_minus_a', * from (select * from b except select * from a)
