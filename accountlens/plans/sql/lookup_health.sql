-- Lookups per manifested run and endpoint, by what became of them.
WITH
-- @include landed
,
keys AS (
    SELECT session_id, 'vanity' AS endpoint, vanity_name AS request_key FROM vanity_names
    UNION ALL
    SELECT session_id, e.endpoint, steam_id
    FROM lookup_keys, (VALUES ('summary'), ('level'), ('games'), ('inventory')) e(endpoint)
),
judged AS (
    SELECT k.session_id, k.endpoint,
           CASE WHEN p.session_id IS NULL THEN 'missing'
                WHEN p.j IS NULL OR json_type(p.j) <> 'OBJECT' THEN 'failed'
                WHEN k.endpoint IN ('summary', 'inventory') AND p.http_status <> 200 THEN 'failed'
                ELSE 'answered' END AS outcome
    FROM keys k
    LEFT JOIN parsed p ON p.session_id = k.session_id AND p.endpoint = k.endpoint AND p.request_key = k.request_key
)
SELECT r.session_id, e.endpoint, count(j.outcome) AS lookups,
       count(*) FILTER (j.outcome = 'answered') AS answered,
       count(*) FILTER (j.outcome = 'failed') AS failed,
       count(*) FILTER (j.outcome = 'missing') AS missing
FROM (SELECT DISTINCT session_id FROM manifests) r
CROSS JOIN (VALUES ('vanity'), ('summary'), ('level'), ('games'), ('inventory')) e(endpoint)
LEFT JOIN judged j ON j.session_id = r.session_id AND j.endpoint = e.endpoint
GROUP BY r.session_id, e.endpoint
