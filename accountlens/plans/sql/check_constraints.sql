-- Stored rows breaking the declared unique, not-null, reference, status and length rules.
SELECT DISTINCT * FROM (
    SELECT 'parse_sessions' AS table_name, 'unique' AS rule, CAST(id AS VARCHAR) AS row_key FROM parse_sessions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'profiles', 'unique', CAST(id AS VARCHAR) FROM profiles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'profiles', 'unique', steam_id FROM profiles WHERE steam_id IS NOT NULL GROUP BY steam_id HAVING count(*) > 1
    UNION ALL SELECT 'games', 'unique', CAST(id AS VARCHAR) FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'games', 'unique', CAST(app_id AS VARCHAR) FROM games WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) > 1
    UNION ALL SELECT 'profile_snapshots', 'unique', session_id || ':' || profile_id FROM profile_snapshots
              WHERE session_id IS NOT NULL AND profile_id IS NOT NULL GROUP BY session_id, profile_id HAVING count(*) > 1
    UNION ALL SELECT 'profiles', 'not_null', CAST(id AS VARCHAR) FROM profiles WHERE steam_id IS NULL
    UNION ALL SELECT 'games', 'not_null', CAST(id AS VARCHAR) FROM games WHERE app_id IS NULL OR name IS NULL
    UNION ALL SELECT 'profile_snapshots', 'foreign_key', concat_ws(':', session_id, profile_id) FROM profile_snapshots s
              WHERE (s.session_id IS NOT NULL AND s.session_id NOT IN (SELECT id FROM parse_sessions WHERE id IS NOT NULL))
                 OR (s.profile_id IS NOT NULL AND s.profile_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL))
    UNION ALL SELECT 'parse_sessions', 'status', CAST(id AS VARCHAR) FROM parse_sessions WHERE status IS NULL OR status NOT IN ('success', 'failed', 'pending')
    UNION ALL SELECT 'profiles', 'length', CAST(id AS VARCHAR) FROM profiles
              WHERE length(steam_id) > 50 OR length(nickname) > 255 OR length(country) > 10
    UNION ALL SELECT 'parse_sessions', 'length', CAST(id AS VARCHAR) FROM parse_sessions
              WHERE length(parse_time_display) > 50 OR length(timestamp_str) > 20
)
