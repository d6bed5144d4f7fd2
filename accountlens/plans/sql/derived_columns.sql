-- derived_columns
WITH
-- @include summary
SELECT s.session_id, s.profile_id, s.library_value, s.inventory_value, CAST(s.library_value + s.inventory_value AS DECIMAL(11, 2)) AS total_value, CAST(timezone('UTC', ps.parse_time) AS DATE) AS parse_date FROM profile_snapshots s LEFT JOIN parse_sessions ps ON ps.id = s.session_id
