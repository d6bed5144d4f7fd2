-- profile_cards
WITH
-- @include summary
SELECT session_id, id AS profile_id, nickname, NULLIF(avatar_url, '') AS avatar_url, snapshot_level, COALESCE(NULLIF(country, ''), 'Неизвестно') AS country_text, steam_id, games_count, CASE WHEN library_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(library_value AS DOUBLE)) END AS library_text, CASE WHEN inventory_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(inventory_value AS DOUBLE)) END AS inventory_text, CASE WHEN total_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(total_value AS DOUBLE)) END AS total_text, profile_url FROM session_rows
