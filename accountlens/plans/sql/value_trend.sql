-- value_trend
WITH
-- @include summary
SELECT session_id, rank, parse_time, grand_total_value FROM ranked_runs WHERE rank <= 100
