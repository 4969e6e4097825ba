-- The hand-kept symbol map, values unchanged.
select venue, venue_symbol, asset_pair, base_asset, quote_asset from venue_pair_map
