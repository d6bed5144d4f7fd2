-- value_by_account
WITH
-- @include summary
SELECT session_id, steam_id, nickname, 'library' AS component, library_value AS value FROM session_rows UNION ALL SELECT session_id, steam_id, nickname, 'inventory', inventory_value FROM session_rows
