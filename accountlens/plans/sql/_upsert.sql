-- Shared CTEs of the upserts: winning attempts per account, profiles after the upsert.
, winners AS (
    SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY steam_id ORDER BY session_id DESC, input_pos DESC) AS rn,
               min(parsed_at) OVER (PARTITION BY steam_id) AS first_success
        FROM attempts a WHERE success AND session_id IN (SELECT session_id FROM runs)
    ) WHERE rn = 1
),
merged AS (
    SELECT p.id, COALESCE(p.steam_id, w.steam_id) AS steam_id,
           w.steam_id IS NOT NULL AND (p.id IS NULL OR p.last_session_id IS NULL
               OR w.session_id > p.last_session_id
               OR (w.session_id = p.last_session_id AND (p.last_input_pos IS NULL OR w.input_pos > p.last_input_pos))) AS later,
           p.nickname AS p_nickname, p.country AS p_country, p.avatar_url AS p_avatar_url, p.steam_level AS p_steam_level,
           p.profile_url AS p_profile_url, p.first_seen AS p_first_seen, p.last_updated AS p_last_updated,
           p.last_session_id AS p_sid, p.last_input_pos AS p_pos,
           w.nickname, w.country, w.avatar_url, w.steam_level, w.profile_url, w.parsed_at, w.session_id, w.input_pos,
           w.first_success
    FROM profiles p FULL OUTER JOIN winners w ON w.steam_id = p.steam_id
),
profiles_after AS (
    SELECT COALESCE(id, (SELECT COALESCE(max(id), 0) FROM profiles)
                        + row_number() OVER (PARTITION BY id IS NULL ORDER BY steam_id)) AS id,
           steam_id,
           CASE WHEN later THEN nickname ELSE p_nickname END AS nickname,
           CASE WHEN later THEN country ELSE p_country END AS country,
           CASE WHEN later THEN avatar_url ELSE p_avatar_url END AS avatar_url,
           CASE WHEN later THEN steam_level ELSE p_steam_level END AS steam_level,
           CASE WHEN later THEN profile_url ELSE p_profile_url END AS profile_url,
           CASE WHEN p_first_seen IS NULL THEN first_success WHEN first_success IS NULL THEN p_first_seen
                ELSE least(p_first_seen, first_success) END AS first_seen,
           CASE WHEN later THEN parsed_at ELSE p_last_updated END AS last_updated,
           CASE WHEN later THEN session_id ELSE p_sid END AS last_session_id,
           CASE WHEN later THEN input_pos ELSE p_pos END AS last_input_pos
    FROM merged
)
