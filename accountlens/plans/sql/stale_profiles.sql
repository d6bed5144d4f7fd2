-- stale_profiles: each stored account's last run with a snapshot and the stored runs since.
WITH
runs AS (
    SELECT id AS session_id, parse_time, row_number() OVER (ORDER BY parse_time ASC NULLS FIRST, id ASC) AS run_no
    FROM parse_sessions
),
last AS (
    SELECT s.profile_id, arg_max(r.session_id, r.run_no) AS last_session_id,
           arg_max(r.parse_time, r.run_no) AS last_parse_time, max(r.run_no) AS run_no
    FROM profile_snapshots s JOIN runs r USING (session_id)
    GROUP BY s.profile_id
)
SELECT p.id AS profile_id, p.steam_id, p.nickname, l.last_session_id, l.last_parse_time,
       CAST((SELECT coalesce(max(run_no), 0) FROM runs) - coalesce(l.run_no, 0) AS INTEGER) AS runs_missed
FROM profiles p LEFT JOIN last l ON l.profile_id = p.id
