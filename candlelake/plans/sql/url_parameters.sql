-- The 'interval' parameter of each payload's request URL.
select file_path,
       case when instr(request_url, 'interval=') > 0
            then nullif(split_part(split_part(request_url, 'interval=', 2), '&', 1), '') end as param_value
from venue_payloads
