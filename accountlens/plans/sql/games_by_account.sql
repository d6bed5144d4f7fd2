-- games_by_account
WITH
-- @include summary
SELECT session_id, steam_id, nickname, games_count FROM session_rows
