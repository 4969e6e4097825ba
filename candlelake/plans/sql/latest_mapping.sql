-- Latest revision row of each venue symbol in the map's edit history.
select * from pair_map_edits
qualify row_number() over (partition by venue, venue_symbol order by revision desc) = 1
