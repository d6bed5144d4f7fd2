-- Shared CTEs over landed runs: kept replies, identified inputs, resolved names,
-- looked-up keys, decoded replies per key, and one attempt per listed input.
acc AS (
    SELECT DISTINCT session_id, input_pos, input, parsed_at FROM accounts
),
latest AS (
    SELECT session_id, endpoint, request_key, http_status, body, fetched_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY session_id, endpoint, request_key
            ORDER BY fetched_at DESC, http_status ASC, body ASC NULLS LAST) AS rn
        FROM responses
    ) WHERE rn = 1
),
parsed AS (
    SELECT session_id, endpoint, request_key, http_status, fetched_at, body,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM latest
),
ident AS (
    SELECT *,
           CASE WHEN input IS NULL OR input = '' THEN 'none'
                WHEN token = '' OR regexp_full_match(token, '[0-9]+') THEN 'id'
                ELSE 'vanity' END AS kind,
           CASE WHEN input IS NULL OR input = '' THEN NULL
                WHEN token = '' THEN input
                ELSE token END AS account_key
    FROM (SELECT *, regexp_extract(input, 'steamcommunity\.com/(profiles|id)/([A-Za-z0-9_]+)', 2) AS token FROM acc)
),
vanity_names AS (
    SELECT DISTINCT session_id, account_key AS vanity_name FROM ident WHERE kind = 'vanity'
),
resolved AS (
    SELECT n.session_id, n.vanity_name,
           CASE WHEN p.j IS NOT NULL THEN
                CASE WHEN json_type(p.j) = 'OBJECT'
                      AND json_type(p.j, '$.response.success') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND json_type(p.j, '$.response.steamid') = 'VARCHAR'
                     THEN CASE WHEN CAST(json_extract(p.j, '$.response.success') AS DOUBLE) = 1
                                AND json_extract_string(p.j, '$.response.steamid') <> ''
                               THEN json_extract_string(p.j, '$.response.steamid') ELSE '' END
                     ELSE '' END
                ELSE '' END AS steam_id
    FROM vanity_names n
    LEFT JOIN parsed p ON p.endpoint = 'vanity' AND p.session_id = n.session_id AND p.request_key = n.vanity_name
),
inputs AS (
    SELECT i.*,
           CASE WHEN i.kind = 'id' THEN i.account_key
                WHEN i.kind = 'vanity' THEN COALESCE(r.steam_id, '') END AS account_id
    FROM ident i
    LEFT JOIN resolved r ON i.kind = 'vanity' AND r.session_id = i.session_id AND r.vanity_name = i.account_key
),
lookup_keys AS (
    SELECT DISTINCT session_id, account_id AS steam_id FROM inputs WHERE account_id IS NOT NULL AND account_id <> ''
),
summary_first AS (
    SELECT k.session_id, k.steam_id,
           CASE WHEN s.http_status = 200 AND json_type(s.j, '$.response.players') = 'ARRAY'
                 AND json_array_length(s.j, '$.response.players') > 0
                THEN json_extract(s.j, '$.response.players[0]') END AS p
    FROM lookup_keys k
    LEFT JOIN parsed s ON s.endpoint = 'summary' AND s.session_id = k.session_id AND s.request_key = k.steam_id
),
summary_outcome AS (
    SELECT *,
           CASE WHEN p IS NULL THEN 'placeholder'
                WHEN json_type(p) = 'NULL' THEN 'no_player'
                WHEN json_type(p) = 'OBJECT' AND len(json_keys(p)) = 0 THEN 'no_player'
                ELSE 'player' END AS outcome
    FROM summary_first
),
summary AS (
    SELECT session_id, steam_id, outcome,
           CASE outcome WHEN 'player' THEN
                CASE WHEN json_type(p, '$.personaname') IS NULL THEN 'Неизвестно'
                     WHEN json_type(p, '$.personaname') = 'NULL' THEN NULL
                     ELSE json_extract_string(p, '$.personaname') END
                WHEN 'placeholder' THEN 'User_' || right(steam_id, 8) END AS nickname,
           CASE outcome WHEN 'player' THEN
                CASE WHEN json_type(p, '$.loccountrycode') IS NULL THEN 'Неизвестно'
                     WHEN json_type(p, '$.loccountrycode') = 'NULL' THEN NULL
                     ELSE json_extract_string(p, '$.loccountrycode') END
                WHEN 'placeholder' THEN 'Unknown' END AS country,
           CASE outcome WHEN 'player' THEN
                CASE WHEN json_type(p, '$.avatarfull') IS NULL THEN ''
                     WHEN json_type(p, '$.avatarfull') = 'NULL' THEN NULL
                     ELSE json_extract_string(p, '$.avatarfull') END
                WHEN 'placeholder' THEN '' END AS avatar_url,
           CASE outcome WHEN 'player' THEN
                CASE WHEN json_type(p, '$.profileurl') IS NULL THEN 'https://steamcommunity.com/profiles/' || steam_id
                     WHEN json_type(p, '$.profileurl') = 'NULL' THEN NULL
                     ELSE json_extract_string(p, '$.profileurl') END
                WHEN 'placeholder' THEN 'https://steamcommunity.com/profiles/' || steam_id END AS profile_url
    FROM summary_outcome
),
levels AS (
    SELECT k.session_id, k.steam_id,
           CASE WHEN json_type(l.j) = 'OBJECT' AND json_type(l.j, '$.response') = 'OBJECT'
                 AND json_type(l.j, '$.response.player_level') IS NOT NULL
                THEN CASE WHEN json_type(l.j, '$.response.player_level') = 'NULL' THEN NULL
                          ELSE TRY_CAST(json_extract_string(l.j, '$.response.player_level') AS INTEGER) END
                ELSE 10 END AS steam_level
    FROM lookup_keys k
    LEFT JOIN parsed l ON l.endpoint = 'level' AND l.session_id = k.session_id AND l.request_key = k.steam_id
),
games_state AS (
    SELECT k.session_id, k.steam_id, g.j,
           CASE WHEN g.j IS NULL OR json_type(g.j, '$.response') IS NULL THEN 'default'
                WHEN json_type(g.j, '$.response') <> 'OBJECT' THEN 'bad_payload'
                ELSE 'ok' END AS state
    FROM lookup_keys k
    LEFT JOIN parsed g ON g.endpoint = 'games' AND g.session_id = k.session_id AND g.request_key = k.steam_id
),
games AS (
    SELECT session_id, steam_id, state,
           CASE state WHEN 'ok' THEN
                CASE WHEN json_type(j, '$.response.game_count') IS NULL THEN 0
                     WHEN json_type(j, '$.response.game_count') = 'NULL' THEN NULL
                     ELSE TRY_CAST(json_extract_string(j, '$.response.game_count') AS INTEGER) END
                WHEN 'default' THEN 0 END AS reported_count,
           CASE state WHEN 'ok' THEN
                CASE WHEN json_type(j, '$.response.games') = 'ARRAY' THEN CAST(json_array_length(j, '$.response.games') AS INTEGER) ELSE 0 END
                WHEN 'default' THEN 0 END AS listed_games
    FROM games_state
),
inventory AS (
    SELECT k.session_id, k.steam_id,
           CAST(CASE WHEN v.http_status = 200 AND json_type(v.j) = 'OBJECT' AND json_type(v.j, '$.assets') = 'ARRAY'
                     THEN json_array_length(v.j, '$.assets') ELSE 0 END * CAST(5.00 AS DECIMAL(10, 2)) AS DECIMAL(10, 2)) AS inventory_value
    FROM lookup_keys k
    LEFT JOIN parsed v ON v.endpoint = 'inventory' AND v.session_id = k.session_id AND v.request_key = k.steam_id
),
lookups AS (
    SELECT s.session_id, s.steam_id, s.outcome, s.nickname, s.country, s.avatar_url, s.profile_url,
           l.steam_level, g.state, g.reported_count, g.listed_games,
           CAST(g.listed_games * CAST(10.00 AS DECIMAL(10, 2)) AS DECIMAL(10, 2)) AS library_value,
           i.inventory_value
    FROM summary s
    JOIN levels l USING (session_id, steam_id)
    JOIN games g USING (session_id, steam_id)
    JOIN inventory i USING (session_id, steam_id)
),
attempt_errors AS (
    SELECT i.session_id, i.input_pos, i.input, i.parsed_at, i.account_id, k.*,
           CASE WHEN i.account_id IS NULL OR i.account_id = '' THEN 'no_id'
                WHEN k.outcome = 'no_player' THEN 'no_player'
                WHEN k.state = 'bad_payload' THEN 'bad_payload'
                WHEN length(i.account_id) > 50 OR length(k.nickname) > 255 OR length(k.country) > 10 THEN 'constraint'
                END AS error
    FROM inputs i
    LEFT JOIN lookups k ON k.session_id = i.session_id AND k.steam_id = i.account_id
),
attempts AS (
    SELECT session_id, input_pos, input, error IS NULL AS success, error,
           CASE WHEN error IS NULL THEN account_id END AS steam_id,
           CASE WHEN error IS NULL THEN nickname END AS nickname,
           CASE WHEN error IS NULL THEN country END AS country,
           CASE WHEN error IS NULL THEN avatar_url END AS avatar_url,
           CASE WHEN error IS NULL THEN steam_level END AS steam_level,
           CASE WHEN error IS NULL THEN reported_count END AS games_count,
           CASE WHEN error IS NULL THEN library_value END AS library_value,
           CASE WHEN error IS NULL THEN inventory_value END AS inventory_value,
           CASE WHEN error IS NULL THEN profile_url END AS profile_url,
           parsed_at
    FROM attempt_errors
),
runs AS (
    SELECT DISTINCT session_id, parse_time, landed_at FROM manifests
)
