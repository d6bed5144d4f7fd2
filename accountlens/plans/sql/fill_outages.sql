-- Placeholder snapshots between two real ones take the values of the latest real one before them.
WITH marked AS (
    SELECT s.session_id, s.profile_id, s.steam_level, s.games_count, s.library_value, s.inventory_value, r.parse_time,
           coalesce(s.steam_level = 10 AND s.games_count = 0 AND s.library_value = 0 AND s.inventory_value = 0, false) AS failed
    FROM profile_snapshots s JOIN parse_sessions r ON r.id = s.session_id
),
sourced AS (
    SELECT m.*, CASE WHEN m.failed AND EXISTS (
               SELECT 1 FROM marked x WHERE x.profile_id = m.profile_id AND NOT x.failed
               AND (x.parse_time > m.parse_time OR (x.parse_time = m.parse_time AND x.session_id > m.session_id))
           ) THEN (
               SELECT max(struct_pack(t := x.parse_time, id := x.session_id)).id FROM marked x WHERE x.profile_id = m.profile_id AND NOT x.failed
               AND (x.parse_time < m.parse_time OR (x.parse_time = m.parse_time AND x.session_id < m.session_id))
           ) END AS filled_from
    FROM marked m
)
SELECT s.session_id, s.profile_id, v.steam_level, v.games_count, v.library_value, v.inventory_value,
       CAST(v.library_value + v.inventory_value AS DECIMAL(11, 2)) AS total_value, s.filled_from
FROM sourced s JOIN marked v ON v.profile_id = s.profile_id AND v.session_id = coalesce(s.filled_from, s.session_id)
