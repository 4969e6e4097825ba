-- Host (with port) of each payload's request URL.
select file_path,
       split_part(split_part(replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''),
                                     'https://', ''), '/', 1), '?', 1) as url_host
from venue_payloads
