-- Run summary: stored counters plus snapshot measures, NULL sums and mean for runs without snapshots.
WITH m AS (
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
)
SELECT ps.id AS session_id,
       ps.parse_time,
       CAST(timezone('UTC', ps.parse_time) AS DATE) AS parse_date,
       ps.parse_time_display,
       ps.total_profiles,
       ps.successful_profiles,
       ps.failed_profiles,
       ps.status,
       CAST(COALESCE(m.countries_count, 0) AS BIGINT) AS countries_count,
       CAST(m.total_games AS BIGINT) AS total_games,
       CAST(CAST(CASE WHEN m.level_rows > 0
                THEN sign(m.level_sum) * ((200 * abs(m.level_sum) + m.level_rows) // (2 * m.level_rows)) END
                AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS avg_level,
       CAST(m.total_library_value AS DECIMAL(20, 2)) AS total_library_value,
       CAST(m.total_inventory_value AS DECIMAL(20, 2)) AS total_inventory_value,
       CAST(m.grand_total_value AS DECIMAL(21, 2)) AS grand_total_value
FROM parse_sessions ps
LEFT JOIN m ON m.session_id = ps.id
