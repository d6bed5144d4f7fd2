-- sessions_table
WITH
-- @include summary
SELECT session_id, rank, parse_time_display, total_profiles, successful_profiles, failed_profiles, total_games, CASE WHEN avg_level IS NOT NULL THEN format('{:.1f}', CAST(avg_level AS DOUBLE)) END AS avg_level_text, CASE WHEN grand_total_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(grand_total_value AS DOUBLE)) END AS grand_total_text FROM ranked_runs WHERE rank <= 100
