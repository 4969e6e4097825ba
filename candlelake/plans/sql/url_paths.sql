-- Path of each payload's request URL: after the first '/', up to '?'.
with r as (select file_path, replace(replace(request_url, 'http://', ''), 'https://', '') as rest from venue_payloads)
select file_path,
       split_part(case when instr(rest, '/') > 0 then substring(rest, instr(rest, '/') + 1)
                       when instr(rest, '?') > 0 then substring(rest, instr(rest, '?'))
                       else rest end, '?', 1) as url_path
from r
