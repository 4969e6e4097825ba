-- Versions of the symbol-map history that overlap or leave a gap within their key.
with h as ({snapshot_pair_map}),
b as (select venue_pair_key, valid_from as lower_bound,
             coalesce(valid_to, timestamp '9999-12-31 00:00:00') as upper_bound from h),
w as (select *, lead(lower_bound) over (partition by venue_pair_key order by lower_bound, upper_bound) as next_lower,
             row_number() over (partition by venue_pair_key order by lower_bound desc, upper_bound desc) = 1 as is_last
      from b)
select venue_pair_key, lower_bound, upper_bound from w
where not (coalesce(lower_bound < upper_bound, false) and (is_last or coalesce(upper_bound = next_lower, false)))
