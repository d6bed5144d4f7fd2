-- split_outcomes over the landed runs.
WITH
-- @include landed
SELECT session_id, input_pos, input AS account, error FROM attempts WHERE NOT success
