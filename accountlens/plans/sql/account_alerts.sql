-- Jumps of at least half the value before, and gaps of more than 28 days, up to the newest snapshot.
WITH seen AS (
    SELECT DISTINCT profile_id, session_id, parsed_at, CAST(library_value + inventory_value AS DECIMAL(11, 2)) AS value FROM profile_snapshots
),
valued AS (
    SELECT *, lag(value) OVER (PARTITION BY profile_id ORDER BY parsed_at, session_id) AS old_value FROM seen WHERE value > 0
),
followed AS (
    SELECT *, coalesce(lead(parsed_at) OVER (PARTITION BY profile_id ORDER BY parsed_at, session_id), (SELECT max(parsed_at) FROM seen)) AS next_at FROM seen
)
SELECT profile_id, session_id, 'value' AS kind, parsed_at AS alerted_at, old_value, value AS new_value
FROM valued WHERE 2 * abs(value - old_value) >= old_value
UNION ALL
SELECT profile_id, session_id, 'silent', parsed_at + INTERVAL 28 DAY, NULL, NULL FROM followed WHERE next_at > parsed_at + INTERVAL 28 DAY
