    select venue, venue_symbol, asset_pair, base_asset, quote_asset from pair_map_edits
    where revision = (select max(revision) from pair_map_edits)
