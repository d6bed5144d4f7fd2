-- export_sessions_json
WITH
-- @include summary
SELECT * FROM summary
