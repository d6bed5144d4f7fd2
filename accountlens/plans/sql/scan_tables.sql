-- Rows stored per table.
SELECT 'parse_sessions' AS table_name, count(*) AS rows FROM parse_sessions
UNION ALL SELECT 'profiles', count(*) FROM profiles
UNION ALL SELECT 'profile_snapshots', count(*) FROM profile_snapshots
UNION ALL SELECT 'games', count(*) FROM games
