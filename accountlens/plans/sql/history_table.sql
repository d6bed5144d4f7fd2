-- history_table
WITH
-- @include summary
SELECT profile_id, session_id, parse_time_display, steam_level, games_count, library_value, inventory_value, total_value FROM history
