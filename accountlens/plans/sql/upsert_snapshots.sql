-- Snapshots after the successful attempts of the manifested runs; the last input of a run wins.
WITH
-- @include landed
-- @include upsert
-- @include snapshots
SELECT session_id, profile_id, steam_id, steam_level, games_count, library_value, inventory_value,
       CAST(library_value + inventory_value AS DECIMAL(11, 2)) AS total_value, parsed_at, status, error_message
FROM both_rows
