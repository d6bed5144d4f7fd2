-- Profiles after the successful attempts of the manifested runs, last write winning.
WITH
-- @include landed
-- @include upsert
SELECT id, steam_id, nickname, country, avatar_url, steam_level, profile_url, first_seen, last_updated, last_session_id, last_input_pos
FROM profiles_after
