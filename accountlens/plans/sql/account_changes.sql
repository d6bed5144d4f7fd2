-- account_changes: each stored snapshot against the same account's previous snapshot.
WITH
-- @include summary
SELECT profile_id, session_id, parse_time, lag(session_id) OVER w AS prev_session_id,
       CAST(steam_level - lag(steam_level) OVER w AS INTEGER) AS level_change,
       CAST(games_count - lag(games_count) OVER w AS INTEGER) AS games_change,
       CAST(total_value - lag(total_value) OVER w AS DECIMAL(12, 2)) AS value_change
FROM history
WINDOW w AS (PARTITION BY profile_id ORDER BY parse_time ASC NULLS FIRST, session_id ASC)
