-- error_breakdown: failed inputs per run and error code, beside the run's input total.
WITH
-- @include landed
,
totals AS (
    SELECT session_id, count(*) AS total_inputs FROM attempts GROUP BY session_id
)
SELECT a.session_id, a.error, count(*) AS failed, t.total_inputs
FROM attempts a JOIN totals t USING (session_id)
WHERE a.error IS NOT NULL
GROUP BY a.session_id, a.error, t.total_inputs
