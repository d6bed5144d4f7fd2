-- level_series
WITH
-- @include summary
SELECT profile_id, session_id, parse_time, steam_level FROM history_topk
