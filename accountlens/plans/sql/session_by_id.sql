-- session_by_id
WITH
-- @include summary
SELECT * FROM summary WHERE session_id = (SELECT max(id) FROM parse_sessions)
