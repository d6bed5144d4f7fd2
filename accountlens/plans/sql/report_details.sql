-- Report body: numbered successful inputs of each manifested run.
WITH
-- @include landed
SELECT a.session_id, CAST(row_number() OVER (PARTITION BY a.session_id ORDER BY a.input_pos) AS INTEGER) AS number,
       a.input_pos, a.nickname, a.steam_id, a.country, a.steam_level,
       strftime(timezone('UTC', a.parsed_at), '%Y-%m-%d %H:%M:%S') AS parsed_text, a.games_count,
       CASE WHEN a.library_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(a.library_value AS DOUBLE)) END AS library_text, CASE WHEN a.inventory_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(a.inventory_value AS DOUBLE)) END AS inventory_text, a.profile_url,
       strftime(timezone('UTC', r.parse_time), '%d.%m.%Y %H:%M:%S') AS report_date
FROM attempts a JOIN runs r USING (session_id)
WHERE a.success
