-- Games that only one of an account's two successive non-empty games replies lists.
WITH
-- @include landed
,
elements AS (
    SELECT g.session_id, g.steam_id, unnest(json_extract(g.j, '$.response.games[*]')) AS e,
           generate_subscripts(json_extract(g.j, '$.response.games[*]'), 1) AS pos
    FROM games_state g
    WHERE g.state = 'ok' AND g.session_id IN (SELECT session_id FROM runs)
      AND EXISTS (SELECT 1 FROM attempts a WHERE a.success AND a.session_id = g.session_id AND a.steam_id = g.steam_id)
),
apps AS (
    SELECT session_id, steam_id, CAST(json_extract_string(e, '$.appid') AS INTEGER) AS app_id,
           json_extract_string(e, '$.name') AS name
    FROM elements
    WHERE json_type(e, '$.appid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY session_id, steam_id, app_id ORDER BY pos) = 1
),
replies AS (
    SELECT session_id, steam_id, lag(session_id) OVER (PARTITION BY steam_id ORDER BY session_id) AS prev_session_id
    FROM (SELECT DISTINCT session_id, steam_id FROM apps)
)
SELECT r.session_id, r.prev_session_id, r.steam_id, a.app_id, 'added' AS change, a.name
FROM replies r JOIN apps a USING (session_id, steam_id)
WHERE r.prev_session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apps b WHERE b.session_id = r.prev_session_id AND b.steam_id = r.steam_id AND b.app_id = a.app_id)
UNION ALL
SELECT r.session_id, r.prev_session_id, r.steam_id, a.app_id, 'removed', a.name
FROM replies r JOIN apps a ON a.session_id = r.prev_session_id AND a.steam_id = r.steam_id
WHERE NOT EXISTS (SELECT 1 FROM apps b WHERE b.session_id = r.session_id AND b.steam_id = r.steam_id AND b.app_id = a.app_id)
