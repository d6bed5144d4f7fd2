-- resolve_vanity over the landed runs.
WITH
-- @include landed
SELECT session_id, vanity_name, steam_id FROM resolved
