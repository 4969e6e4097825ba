-- Type-2 history of the symbol map: a version starts where a key's tracked values change.
with e as (
    select md5(concat_ws('-', coalesce(cast(venue as varchar), '_dbt_utils_surrogate_key_null_'),
                              coalesce(cast(venue_symbol as varchar), '_dbt_utils_surrogate_key_null_'))) as venue_pair_key,
           *,
           lag((asset_pair, base_asset, quote_asset)) over (partition by venue, venue_symbol order by revision) as prev
    from pair_map_edits),
starts as (select * from e where prev is null or prev is distinct from (asset_pair, base_asset, quote_asset))
select venue_pair_key, venue, venue_symbol, asset_pair, base_asset, quote_asset, revised_at as valid_from,
       lead(revised_at) over (partition by venue_pair_key order by revision) as valid_to
from starts
