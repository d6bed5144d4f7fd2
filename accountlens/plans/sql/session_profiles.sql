-- session_profiles
WITH
-- @include summary
SELECT *, CAST(row_number() OVER (PARTITION BY session_id ORDER BY total_value DESC NULLS FIRST, steam_id ASC) AS INTEGER) AS value_rank FROM session_rows
