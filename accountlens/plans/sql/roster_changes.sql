-- roster_changes: accounts that joined or left the list of each manifested run.
WITH
-- @include landed
,
manifested AS (
    SELECT DISTINCT session_id, parse_time FROM manifests
),
ordered AS (
    SELECT session_id, lag(session_id) OVER w AS prev_session_id, lead(session_id) OVER w AS next_session_id
    FROM manifested
    WINDOW w AS (ORDER BY parse_time ASC NULLS FIRST, session_id ASC)
),
listed AS (
    SELECT k.session_id, k.steam_id FROM lookup_keys k WHERE k.session_id IN (SELECT session_id FROM manifested)
)
SELECT c.session_id, o.prev_session_id, c.steam_id, 'joined' AS change
FROM listed c JOIN ordered o USING (session_id)
WHERE NOT EXISTS (SELECT 1 FROM listed p WHERE p.session_id = o.prev_session_id AND p.steam_id = c.steam_id)
UNION ALL
SELECT o.next_session_id AS session_id, p.session_id AS prev_session_id, p.steam_id, 'left' AS change
FROM listed p JOIN ordered o USING (session_id)
WHERE o.next_session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed c WHERE c.session_id = o.next_session_id AND c.steam_id = p.steam_id)
