-- recent_sessions
WITH
-- @include summary
SELECT * FROM ranked_runs WHERE rank <= 100
