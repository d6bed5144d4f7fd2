-- extract_account_id over the landed runs.
WITH
-- @include landed
SELECT session_id, input_pos, input, kind, account_key FROM ident
