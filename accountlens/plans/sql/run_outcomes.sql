-- One line per input: nickname and level, or the first 50 characters and the error.
WITH
-- @include landed
SELECT session_id, input_pos, success,
       CASE WHEN success THEN nickname ELSE substring(input, 1, 50) END AS label,
       CASE WHEN success THEN CAST(steam_level AS VARCHAR) ELSE error END AS detail
FROM attempts
