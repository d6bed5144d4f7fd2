-- JSON checks over every kept reply.
WITH
-- @include landed
SELECT session_id, endpoint, request_key,
       j IS NOT NULL AS parses,
       COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.response') IS NOT NULL, false) AS has_response,
       COALESCE(json_type(j, '$.response') = 'NULL', false) AS response_null,
       CAST(CASE WHEN endpoint = 'summary' AND json_type(j, '$.response.players') = 'ARRAY' THEN json_array_length(j, '$.response.players')
                 WHEN endpoint = 'games' AND json_type(j, '$.response.games') = 'ARRAY' THEN json_array_length(j, '$.response.games')
                 WHEN endpoint = 'inventory' AND json_type(j, '$.assets') = 'ARRAY' THEN json_array_length(j, '$.assets') END AS INTEGER) AS list_len,
       CAST(CASE WHEN endpoint = 'summary' AND json_type(j, '$.response.players[0]') = 'OBJECT'
                 THEN len(json_keys(json_extract(j, '$.response.players[0]'))) END AS INTEGER) AS first_keys
FROM parsed
