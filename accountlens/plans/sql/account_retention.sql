-- Each run with new accounts against itself and every later run, by searching both runs' accounts.
WITH runs AS (
    SELECT id, row_number() OVER (ORDER BY parse_time, id) AS run_no FROM parse_sessions
),
held AS (
    SELECT DISTINCT r.run_no, s.profile_id FROM profile_snapshots s JOIN runs r ON r.id = s.session_id
),
firsts AS (
    SELECT profile_id, min(run_no) AS first_no FROM held GROUP BY profile_id
)
SELECT f.id AS first_session_id, r.id AS session_id, CAST(r.run_no - f.run_no AS INTEGER) AS runs_since,
       count(DISTINCT a.profile_id) AS joined, count(DISTINCT h.profile_id) AS present,
       count(DISTINCT h.profile_id) / count(DISTINCT a.profile_id) AS retained
FROM runs f JOIN runs r ON r.run_no >= f.run_no JOIN firsts a ON a.first_no = f.run_no
LEFT JOIN held h ON h.run_no = r.run_no AND h.profile_id = a.profile_id
GROUP BY f.id, f.run_no, r.id, r.run_no
