-- Stored profile id of each account id of a successful attempt.
WITH
-- @include landed
SELECT w.steam_id, p.id
FROM (SELECT DISTINCT steam_id FROM attempts WHERE success) w
LEFT JOIN profiles p ON p.steam_id = w.steam_id
