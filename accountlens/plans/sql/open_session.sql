-- Stored sessions plus a pending row per landed run not yet stored.
WITH
-- @include landed
-- @include sessions
SELECT id, parse_time, parse_date, parse_time_display, timestamp_str, total_profiles, successful_profiles, failed_profiles, status
FROM opened
