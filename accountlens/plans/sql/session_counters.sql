-- Inputs, successes and failures per run from its attempts.
WITH
-- @include landed
SELECT session_id,
       CAST(count(*) AS INTEGER) AS total_profiles,
       CAST(count(*) FILTER (WHERE success) AS INTEGER) AS successful_profiles,
       CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS failed_profiles
FROM attempts
GROUP BY session_id
