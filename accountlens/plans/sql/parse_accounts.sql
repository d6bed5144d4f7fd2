-- parse_accounts over the landed runs.
WITH
-- @include landed
SELECT * FROM attempts
