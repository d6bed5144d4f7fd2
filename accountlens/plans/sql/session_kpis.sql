-- session_kpis
WITH
-- @include summary
SELECT session_id, total_profiles, successful_profiles, COALESCE(total_games, 0) AS total_games, CASE WHEN avg_level IS NOT NULL THEN format('{:.1f}', CAST(avg_level AS DOUBLE)) END AS avg_level_text, CASE WHEN grand_total_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(grand_total_value AS DOUBLE)) END AS value_text FROM summary
