-- Spans of runs over which an account's name, country, avatar and link stayed the same.
WITH
-- @include landed
,
seen AS (
    SELECT s.steam_id, s.session_id, r.parse_time, s.nickname, s.country, s.avatar_url, s.profile_url
    FROM summary s JOIN runs r USING (session_id)
    WHERE s.outcome = 'player'
      AND EXISTS (SELECT 1 FROM attempts a WHERE a.success AND a.session_id = s.session_id AND a.steam_id = s.steam_id)
),
marked AS (
    SELECT *, row_number() OVER w = 1
              OR nickname IS DISTINCT FROM lag(nickname) OVER w OR country IS DISTINCT FROM lag(country) OVER w
              OR avatar_url IS DISTINCT FROM lag(avatar_url) OVER w OR profile_url IS DISTINCT FROM lag(profile_url) OVER w AS starts
    FROM seen WINDOW w AS (PARTITION BY steam_id ORDER BY session_id)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY steam_id ORDER BY session_id) AS INTEGER) AS version FROM marked
),
spans AS (
    SELECT steam_id, version, max(session_id) AS last_session_id FROM numbered GROUP BY ALL
)
SELECT n.steam_id, n.version, n.nickname, n.country, n.avatar_url, n.profile_url, n.session_id AS first_session_id,
       s.last_session_id, n.parse_time AS valid_from,
       lead(n.parse_time) OVER (PARTITION BY n.steam_id ORDER BY n.version) AS valid_to
FROM numbered n JOIN spans s USING (steam_id, version)
WHERE n.starts
