-- player_level over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, steam_level FROM lookups
