-- At each run, every account at its latest snapshot up to then: each run is held against all earlier ones.
WITH runs AS (
    SELECT id, parse_time, row_number() OVER (ORDER BY parse_time, id) AS run_no FROM parse_sessions
),
held AS (
    SELECT DISTINCT r.run_no, s.profile_id, s.games_count, s.library_value, s.inventory_value
    FROM profile_snapshots s JOIN runs r ON r.id = s.session_id
),
latest AS (
    SELECT r.id, r.run_no AS at_run, h.*
    FROM runs r JOIN held h ON h.run_no <= r.run_no
    QUALIFY row_number() OVER (PARTITION BY r.id, h.profile_id ORDER BY h.run_no DESC) = 1
)
SELECT r.id AS session_id, r.parse_time, count(l.id) AS accounts,
       count(l.id) FILTER (l.run_no < l.at_run) AS carried_accounts,
       CAST(coalesce(sum(l.games_count), 0) AS BIGINT) AS total_games,
       CAST(coalesce(sum(l.library_value), 0) AS DECIMAL(20, 2)) AS library_value,
       CAST(coalesce(sum(l.inventory_value), 0) AS DECIMAL(20, 2)) AS inventory_value,
       CAST(coalesce(sum(l.library_value + l.inventory_value), 0) AS DECIMAL(21, 2)) AS total_value
FROM runs r LEFT JOIN latest l ON l.id = r.id
GROUP BY r.id, r.parse_time
