-- scan_responses over the landed runs.
WITH
-- @include landed
SELECT session_id, endpoint, request_key, http_status, body, fetched_at FROM latest
