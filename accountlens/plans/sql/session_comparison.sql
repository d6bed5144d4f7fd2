-- session_comparison
WITH
-- @include summary
SELECT session_id, lag(session_id) OVER w AS prev_session_id, CAST(successful_profiles - lag(successful_profiles) OVER w AS INTEGER) AS successful_change, CAST(total_games - lag(total_games) OVER w AS BIGINT) AS games_change, CAST(grand_total_value - lag(grand_total_value) OVER w AS DECIMAL(22, 2)) AS value_change FROM summary WINDOW w AS (ORDER BY parse_time ASC NULLS FIRST, session_id ASC)
