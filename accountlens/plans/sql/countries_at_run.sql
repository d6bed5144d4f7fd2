-- Each account of a run takes its latest observed country up to then, or else its first later one, found by search.
WITH
-- @include landed
-- @include upsert
-- @include snapshots
, observed AS (
    SELECT steam_id, session_id, 1 AS live, country FROM summary s
    WHERE outcome = 'player' AND session_id IN (SELECT session_id FROM runs)
      AND EXISTS (SELECT 1 FROM attempts a WHERE a.success AND a.session_id = s.session_id AND a.steam_id = s.steam_id)
    UNION ALL
    SELECT steam_id, coalesce(last_session_id, -1), 0, country FROM profiles WHERE country IS DISTINCT FROM 'Unknown'
),
placed AS (
    SELECT b.session_id,
           (SELECT max(struct_pack(s := o.session_id, l := o.live, c := coalesce(nullif(o.country, ''), 'Неизвестно')))
            FROM observed o WHERE o.steam_id = b.steam_id AND o.session_id <= b.session_id) AS before,
           (SELECT min(struct_pack(s := o.session_id, l := -o.live, c := coalesce(nullif(o.country, ''), 'Неизвестно')))
            FROM observed o WHERE o.steam_id = b.steam_id AND o.session_id > b.session_id) AS after
    FROM both_rows b WHERE b.steam_id IS NOT NULL
)
SELECT session_id, coalesce(before.c, after.c, 'Неизвестно') AS country, count(*) AS accounts, count(*) FILTER (before IS NULL) AS assumed
FROM placed GROUP BY ALL
