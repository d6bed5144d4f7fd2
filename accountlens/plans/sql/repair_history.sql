-- Rows of each stored table, and how many are left when those that break a declared rule go.
WITH valid_runs AS (
    SELECT id FROM parse_sessions
    WHERE status IN ('success', 'failed', 'pending') AND coalesce(length(parse_time_display), 0) <= 50
      AND coalesce(length(timestamp_str), 0) <= 20
),
valid_profiles AS (
    SELECT id FROM profiles
    WHERE steam_id IS NOT NULL AND length(steam_id) <= 50 AND coalesce(length(nickname), 0) <= 255 AND coalesce(length(country), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY steam_id ORDER BY id) = 1
),
valid_games AS (
    SELECT id FROM games WHERE app_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY id) = 1
),
valid_snapshots AS (
    SELECT session_id, profile_id FROM profile_snapshots
    WHERE (session_id IS NULL OR session_id IN (SELECT id FROM valid_runs))
      AND (profile_id IS NULL OR profile_id IN (SELECT id FROM valid_profiles))
    QUALIFY session_id IS NULL OR profile_id IS NULL OR row_number() OVER (PARTITION BY session_id, profile_id) = 1
)
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_refused
FROM (
    SELECT 'parse_sessions' AS table_name, (SELECT count(*) FROM parse_sessions) AS rows_read, (SELECT count(*) FROM valid_runs) AS rows_kept
    UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), (SELECT count(*) FROM valid_profiles)
    UNION ALL SELECT 'games', (SELECT count(*) FROM games), (SELECT count(*) FROM valid_games)
    UNION ALL SELECT 'profile_snapshots', (SELECT count(*) FROM profile_snapshots), (SELECT count(*) FROM valid_snapshots)
)
