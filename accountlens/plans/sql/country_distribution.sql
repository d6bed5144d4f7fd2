-- country_distribution
WITH
-- @include summary
SELECT session_id, COALESCE(NULLIF(country, ''), 'Неизвестно') AS country, count(*) AS accounts FROM session_rows GROUP BY 1, 2
