-- inventory_value over the landed runs.
WITH
-- @include landed
SELECT session_id, steam_id, inventory_value FROM lookups
