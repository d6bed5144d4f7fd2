-- value_series
WITH
-- @include summary
SELECT profile_id, session_id, parse_time, 'library' AS component, CAST(library_value AS DECIMAL(11, 2)) AS value FROM history_topk UNION ALL SELECT profile_id, session_id, parse_time, 'inventory', CAST(inventory_value AS DECIMAL(11, 2)) FROM history_topk UNION ALL SELECT profile_id, session_id, parse_time, 'total', total_value FROM history_topk
