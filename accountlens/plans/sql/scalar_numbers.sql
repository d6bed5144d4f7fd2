-- Money arithmetic and number text of every stored snapshot.
SELECT session_id, profile_id, total_value,
       CASE WHEN total_value IS NOT NULL THEN '$' || format('{:,.2f}', CAST(total_value AS DOUBLE)) END AS total_text,
       CASE WHEN total_value IS NOT NULL THEN format('{:,.0f}', CAST(total_value AS DOUBLE)) END AS whole_text,
       CASE WHEN steam_level IS NOT NULL THEN format('{:.1f}', CAST(steam_level AS DOUBLE)) END AS level_text,
       CASE WHEN total_value <> 0 THEN CAST(
            sign(inventory_value * total_value) * ((20000 * abs(CAST(inventory_value * 100 AS BIGINT)) + abs(CAST(total_value * 100 AS BIGINT)))
                // (2 * abs(CAST(total_value * 100 AS BIGINT)))) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(10, 4)) END AS inventory_share
FROM (SELECT session_id, profile_id, steam_level, inventory_value, CAST(library_value + inventory_value AS DECIMAL(11, 2)) AS total_value
      FROM profile_snapshots)
