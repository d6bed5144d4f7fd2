-- global_stats
WITH
-- @include summary
SELECT (SELECT count(*) FROM profiles) AS total_profiles, (SELECT count(*) FROM parse_sessions) AS total_sessions, (SELECT count(*) FROM profile_snapshots) AS total_snapshots, (SELECT max(parse_time) FROM parse_sessions) AS last_parse, (SELECT CAST(sum(games_count) AS BIGINT) FROM profile_snapshots) AS total_games, (SELECT CAST(sum(library_value + inventory_value) AS DECIMAL(21, 2)) FROM profile_snapshots) AS total_value
