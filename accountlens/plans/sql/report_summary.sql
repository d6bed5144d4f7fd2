-- Report headline per manifested run with at least one successful input.
WITH
-- @include landed
, ok AS (SELECT * FROM attempts WHERE success AND session_id IN (SELECT session_id FROM runs)),
agg AS (
    SELECT session_id, CAST(count(*) AS INTEGER) AS accounts, CAST(sum(games_count) AS BIGINT) AS total_games,
           CAST(COALESCE(sum(steam_level), 0) AS BIGINT) AS total_level, count(steam_level) AS levels,
           CAST(sum(library_value + inventory_value) AS DECIMAL(21, 2)) AS total_value
    FROM ok GROUP BY session_id
)
SELECT a.session_id, strftime(timezone('UTC', r.parse_time), '%d.%m.%Y %H:%M:%S') AS report_date, a.accounts,
       a.total_games, a.total_level,
       CASE WHEN a.levels > 0 THEN a.total_level / a.levels ELSE 0.0 END AS avg_level,
       format('{:.1f}', CASE WHEN a.levels > 0 THEN a.total_level / a.levels ELSE 0.0 END) AS avg_level_text,
       a.total_value, CASE WHEN a.total_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(a.total_value AS DOUBLE)) END AS total_value_text
FROM agg a JOIN runs r USING (session_id)
