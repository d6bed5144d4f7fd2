-- Run summaries after the ingest that are missing from those before it, or differ.
WITH
-- @include landed
-- @include upsert
-- @include snapshots
-- @include sessions
, before_measures AS (
    SELECT s.session_id, s.steam_level, s.games_count, s.library_value, s.inventory_value, p.country, 'before' AS state
    FROM profile_snapshots s LEFT JOIN profiles p ON p.id = s.profile_id
    UNION ALL
    SELECT s.session_id, s.steam_level, s.games_count, s.library_value, s.inventory_value, p.country, 'after'
    FROM both_rows s LEFT JOIN profiles_after p ON p.id = s.profile_id
),
measures AS (
    SELECT state, session_id, count(DISTINCT country) AS countries_count, sum(games_count) AS games, sum(steam_level) AS level_sum,
           count(steam_level) AS level_rows, sum(library_value) AS library, sum(inventory_value) AS inventory,
           sum(library_value + inventory_value) AS total
    FROM before_measures GROUP BY ALL
),
stored AS (
    SELECT 'before' AS state, id, parse_time, parse_time_display, total_profiles, successful_profiles, failed_profiles, status FROM parse_sessions
    UNION ALL
    SELECT 'after', id, CASE WHEN touched THEN run_time ELSE parse_time END,
           CASE WHEN touched THEN strftime(timezone('UTC', run_time), '%d.%m.%Y %H:%M:%S') ELSE parse_time_display END,
           total_profiles, successful_profiles, failed_profiles, status
    FROM closed
),
summaries AS (
    SELECT s.state, s.id AS session_id, s.parse_time, CAST(timezone('UTC', s.parse_time) AS DATE) AS parse_date, s.parse_time_display,
           s.total_profiles, s.successful_profiles, s.failed_profiles, s.status,
           CAST(coalesce(m.countries_count, 0) AS BIGINT) AS countries_count, CAST(coalesce(m.games, 0) AS BIGINT) AS total_games,
           CAST(coalesce(CAST(CASE WHEN m.level_rows > 0
                    THEN sign(m.level_sum) * ((200 * abs(m.level_sum) + m.level_rows) // (2 * m.level_rows)) END
                    AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)), 0) AS DECIMAL(10, 2)) AS avg_level,
           CAST(coalesce(m.library, 0) AS DECIMAL(20, 2)) AS total_library_value,
           CAST(coalesce(m.inventory, 0) AS DECIMAL(20, 2)) AS total_inventory_value,
           CAST(coalesce(m.total, 0) AS DECIMAL(21, 2)) AS grand_total_value
    FROM stored s LEFT JOIN measures m ON m.session_id = s.id AND m.state = s.state
),
found AS (
    SELECT * EXCLUDE (state) FROM summaries WHERE state = 'after'
    EXCEPT SELECT * EXCLUDE (state) FROM summaries WHERE state = 'before'
)
SELECT session_id, CASE WHEN session_id IN (SELECT id FROM parse_sessions) THEN 'changed' ELSE 'added' END AS change, * EXCLUDE (session_id)
FROM found
