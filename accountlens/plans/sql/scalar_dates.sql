-- Run time formats and dates of every stored run, in UTC.
SELECT id,
       strftime(timezone('UTC', parse_time), '%d.%m.%Y %H:%M:%S') AS display,
       strftime(timezone('UTC', parse_time), '%Y%m%d_%H%M%S') AS stamp,
       strftime(timezone('UTC', parse_time), '%Y-%m-%d %H:%M:%S') AS iso,
       CAST(timezone('UTC', parse_time) AS DATE) AS parse_date,
       date_trunc('second', parse_time) AS parse_second,
       date_trunc('second', parse_time) AS parsed_back
FROM parse_sessions
