-- player_summary over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, outcome, nickname, country, avatar_url, profile_url FROM lookups
