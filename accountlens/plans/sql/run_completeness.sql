-- Each manifested run with its lookups, and the earliest valid reply to each of them up to a day after it landed.
WITH
-- @include landed
, deadlines AS (
    SELECT session_id, min(landed_at) AS landed_at, min(landed_at) + INTERVAL 24 HOUR AS deadline FROM manifests GROUP BY session_id
),
valid AS (
    SELECT r.session_id, r.endpoint, r.request_key, r.fetched_at, CAST(r.body AS JSON) AS j,
           row_number() OVER (PARTITION BY r.session_id, r.endpoint, r.request_key ORDER BY r.fetched_at, r.body) AS place
    FROM responses r JOIN deadlines d ON d.session_id = r.session_id AND r.fetched_at <= d.deadline
    WHERE json_valid(r.body)
),
settling AS (SELECT * FROM valid WHERE place = 1),
named AS (
    SELECT n.session_id, json_extract_string(s.j, '$.response.steamid') AS steam_id
    FROM vanity_names n JOIN settling s ON s.endpoint = 'vanity' AND s.session_id = n.session_id AND s.request_key = n.vanity_name
    WHERE json_type(s.j, '$.response.success') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(s.j, '$.response.steamid') = 'VARCHAR'
      AND CAST(CASE WHEN json_type(s.j, '$.response.success') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(s.j, '$.response.success') END AS DOUBLE) = 1
),
asked AS (
    SELECT session_id, 'vanity' AS endpoint, vanity_name AS request_key FROM vanity_names
    UNION
    SELECT session_id, unnest(['summary', 'level', 'games', 'inventory']), steam_id
    FROM (SELECT session_id, account_key AS steam_id FROM ident WHERE kind = 'id' UNION SELECT * FROM named) WHERE steam_id <> ''
),
counted AS (
    SELECT d.session_id, d.landed_at, d.deadline, count(a.request_key) AS lookups, count(s.fetched_at) AS settled, max(s.fetched_at) AS last_at
    FROM deadlines d LEFT JOIN asked a ON a.session_id = d.session_id
    LEFT JOIN settling s ON s.session_id = a.session_id AND s.endpoint = a.endpoint AND s.request_key = a.request_key
    GROUP BY ALL
)
SELECT session_id, lookups, settled, CASE WHEN lookups = settled THEN 'complete' ELSE 'timed_out' END AS outcome,
       CASE WHEN lookups <> settled THEN deadline WHEN last_at > landed_at THEN last_at ELSE landed_at END AS closed_at
FROM counted
