-- Sessions after ingesting every manifest from the stream: equal to one batch ingest.
WITH
-- @include landed
-- @include sessions
SELECT id,
       CASE WHEN touched THEN run_time ELSE parse_time END AS parse_time,
       CAST(timezone('UTC', CASE WHEN touched THEN run_time ELSE parse_time END) AS DATE) AS parse_date,
       CASE WHEN touched THEN strftime(timezone('UTC', run_time), '%d.%m.%Y %H:%M:%S') ELSE parse_time_display END AS parse_time_display,
       CASE WHEN touched THEN strftime(timezone('UTC', run_time), '%Y%m%d_%H%M%S') ELSE timestamp_str END AS timestamp_str,
       total_profiles, successful_profiles, failed_profiles, status
FROM closed
