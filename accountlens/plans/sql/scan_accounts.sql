-- scan_accounts over the landed runs.
WITH
-- @include landed
SELECT session_id, input_pos, input, parsed_at FROM acc
