-- games_series
WITH
-- @include summary
SELECT profile_id, session_id, parse_time, games_count FROM history_topk
