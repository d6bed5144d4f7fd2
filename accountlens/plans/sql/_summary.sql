-- Shared CTEs over the stored history: run summary, ranked recent runs, drill-down
-- rows, account histories and their newest 50 per account.
summary_measures AS (
    SELECT s.session_id,
           COUNT(DISTINCT p.country) AS countries_count,
           SUM(s.games_count) AS total_games,
           SUM(s.steam_level) AS level_sum,
           COUNT(s.steam_level) AS level_rows,
           SUM(s.library_value) AS total_library_value,
           SUM(s.inventory_value) AS total_inventory_value,
           SUM(s.library_value + s.inventory_value) AS grand_total_value
    FROM profile_snapshots s
    LEFT JOIN profiles p ON p.id = s.profile_id
    GROUP BY s.session_id
),
summary AS (
    SELECT ps.id AS session_id,
           ps.parse_time,
           CAST(timezone('UTC', ps.parse_time) AS DATE) AS parse_date,
           ps.parse_time_display,
           ps.total_profiles,
           ps.successful_profiles,
           ps.failed_profiles,
           ps.status,
           CAST(COALESCE(m.countries_count, 0) AS BIGINT) AS countries_count,
           CAST(COALESCE(m.total_games, 0) AS BIGINT) AS total_games,
           CAST(COALESCE(CAST(CASE WHEN m.level_rows > 0
                    THEN sign(m.level_sum) * ((200 * abs(m.level_sum) + m.level_rows) // (2 * m.level_rows)) END
                    AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)), 0) AS DECIMAL(10, 2)) AS avg_level,
           CAST(COALESCE(m.total_library_value, 0) AS DECIMAL(20, 2)) AS total_library_value,
           CAST(COALESCE(m.total_inventory_value, 0) AS DECIMAL(20, 2)) AS total_inventory_value,
           CAST(COALESCE(m.grand_total_value, 0) AS DECIMAL(21, 2)) AS grand_total_value
    FROM parse_sessions ps
    LEFT JOIN summary_measures m ON m.session_id = ps.id
),
ranked_runs AS (
    SELECT *, CAST(row_number() OVER (ORDER BY parse_time DESC NULLS FIRST, session_id DESC) AS INTEGER) AS rank
    FROM summary
),
session_rows AS (
    SELECT s.session_id, p.id, p.steam_id, p.nickname, p.country, p.avatar_url, p.steam_level, p.profile_url,
           p.first_seen, p.last_updated, s.steam_level AS snapshot_level, s.games_count, s.library_value,
           s.inventory_value, CAST(s.library_value + s.inventory_value AS DECIMAL(11, 2)) AS total_value,
           s.parsed_at, s.status AS snapshot_status, s.error_message
    FROM profile_snapshots s
    JOIN profiles p ON p.id = s.profile_id
),
history AS (
    SELECT s.profile_id, s.session_id, ps.parse_time, ps.parse_time_display, s.steam_level, s.games_count,
           s.library_value, s.inventory_value, CAST(s.library_value + s.inventory_value AS DECIMAL(11, 2)) AS total_value,
           s.parsed_at, s.status, s.error_message
    FROM profile_snapshots s
    JOIN parse_sessions ps ON ps.id = s.session_id
),
history_topk AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY profile_id ORDER BY parse_time DESC NULLS FIRST, session_id DESC) AS INTEGER) AS rank
        FROM history
    ) WHERE rank <= 50
)
