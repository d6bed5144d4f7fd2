-- owned_games over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, state, reported_count, listed_games FROM lookups
