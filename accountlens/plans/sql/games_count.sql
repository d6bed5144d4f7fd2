-- games_count over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, reported_count AS games_count FROM lookups
