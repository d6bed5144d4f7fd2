-- library_value over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, library_value FROM lookups
