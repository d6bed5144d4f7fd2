-- Sessions with every landed run's counters and final status.
WITH
-- @include landed
-- @include sessions
SELECT id, parse_time, parse_date, parse_time_display, timestamp_str, total_profiles, successful_profiles, failed_profiles, status
FROM closed
