-- Values '' and '1' of the binance ignore field.
select ignore as value, count(*) as n_records from binance_us_ohlc where ignore in ('', '1') group by ignore
