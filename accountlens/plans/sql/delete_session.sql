-- Snapshots that remain after removing the oldest stored run.
SELECT session_id, profile_id, steam_level, games_count, library_value, inventory_value,
       CAST(library_value + inventory_value AS DECIMAL(11, 2)) AS total_value, parsed_at, status, error_message
FROM profile_snapshots
WHERE session_id IS NULL OR session_id <> (SELECT min(id) FROM parse_sessions)
