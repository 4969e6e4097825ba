    with p as (
        select file_path, venue, venue_symbol, granularity, body, json_valid(body) as valid,
               case when json_valid(body) then json_type(body) end as body_type,
               case venue when 'binance_us' then 12 when 'coinbase' then 6 when 'kraken' then 8 end as width
        from venue_payloads),
    k as (
        select *, coalesce(venue = 'kraken' and body_type = 'OBJECT'
                           and case when body_type = 'OBJECT' then json_type(json_extract(body, '$.result')) end
                               = 'OBJECT', false) as has_result
        from p),
    c as (
        select *, case when has_result then list_filter(json_keys(json_extract(body, '$.result')),
                                                         lambda x: x <> 'last')[1] end as ckey
        from k),
    d as (
        select *,
               case when venue in ('binance_us', 'coinbase') and body_type = 'ARRAY' then json(body)
                    when has_result and ckey is null then json('[]')
                    when has_result and json_type(json_extract(body, '$.result."' || ckey || '"')) = 'ARRAY'
                         then json_extract(body, '$.result."' || ckey || '"')
               end as candles
        from c),
    e as (
        select *, coalesce(list_bool_and(list_transform(cast(candles as json[]),
                      lambda x: coalesce(json_type(x) = 'ARRAY' and json_array_length(x) = width, false))), true)
                  as widths_ok
        from d)
    select file_path, venue, venue_symbol, granularity, body, candles,
           case when venue is null or width is null then 'venue is not configured'
                when not valid then 'body is not valid JSON'
                when venue = 'kraken' and not has_result then 'kraken body has no result object'
                when venue = 'kraken' and candles is null then 'kraken result candles are not an array'
                when candles is null then 'body is not an array of candle arrays'
                when not widths_ok then 'a candle array does not have ' || width || ' elements'
           end as reason
    from e
