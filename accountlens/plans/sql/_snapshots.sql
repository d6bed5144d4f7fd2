-- Shared CTEs: the new snapshots, and all of them after the upsert.
, fresh AS (
    SELECT a.session_id, p.id AS profile_id, a.steam_id, a.steam_level, a.games_count, a.library_value, a.inventory_value,
           a.parsed_at, 'success' AS status, CAST(NULL AS VARCHAR) AS error_message
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id, steam_id ORDER BY input_pos DESC) AS rn
          FROM attempts WHERE success AND session_id IN (SELECT session_id FROM runs)) a
    JOIN profiles_after p ON p.steam_id = a.steam_id
    WHERE a.rn = 1
),
both_rows AS (
    SELECT s.session_id, s.profile_id, p.steam_id, s.steam_level, s.games_count, s.library_value, s.inventory_value,
           s.parsed_at, s.status, s.error_message
    FROM profile_snapshots s
    LEFT JOIN profiles_after p ON p.id = s.profile_id
    WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.session_id = s.session_id AND f.profile_id = s.profile_id)
    UNION ALL
    SELECT * FROM fresh
)
