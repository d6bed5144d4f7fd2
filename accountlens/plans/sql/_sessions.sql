-- Shared CTEs of session bookkeeping: opened rows, counters of manifested runs, closed rows.
, opened AS (
    SELECT id, parse_time, CAST(timezone('UTC', parse_time) AS DATE) AS parse_date, parse_time_display, timestamp_str,
           total_profiles, successful_profiles, failed_profiles, status, created_at, updated_at, false AS added
    FROM parse_sessions
    UNION ALL
    SELECT session_id, parse_time, CAST(timezone('UTC', parse_time) AS DATE),
           strftime(timezone('UTC', parse_time), '%d.%m.%Y %H:%M:%S'), strftime(timezone('UTC', parse_time), '%Y%m%d_%H%M%S'),
           0, 0, 0, 'pending', NULL, NULL, true
    FROM runs WHERE session_id NOT IN (SELECT id FROM parse_sessions)
),
counters AS (
    SELECT r.session_id, r.parse_time AS run_time,
           CAST(count(a.input_pos) AS INTEGER) AS total,
           CAST(count(a.input_pos) FILTER (WHERE a.success) AS INTEGER) AS ok,
           CAST(count(a.input_pos) FILTER (WHERE NOT a.success) AS INTEGER) AS failed
    FROM runs r LEFT JOIN attempts a USING (session_id)
    GROUP BY r.session_id, r.parse_time
),
closed AS (
    SELECT o.id, o.parse_time, o.parse_date, o.parse_time_display, o.timestamp_str,
           CASE WHEN c.session_id IS NOT NULL THEN c.total ELSE o.total_profiles END AS total_profiles,
           CASE WHEN c.session_id IS NOT NULL THEN c.ok ELSE o.successful_profiles END AS successful_profiles,
           CASE WHEN c.session_id IS NOT NULL THEN c.failed ELSE o.failed_profiles END AS failed_profiles,
           CASE WHEN c.session_id IS NOT NULL THEN CASE WHEN c.ok >= 1 THEN 'success' ELSE 'failed' END ELSE o.status END AS status,
           o.created_at, o.updated_at, o.added, c.session_id IS NOT NULL AS touched, c.run_time
    FROM opened o LEFT JOIN counters c ON c.session_id = o.id
)
