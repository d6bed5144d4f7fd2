-- String functions of identification and labels over every distinct listed input.
SELECT session_id, input_pos,
       regexp_full_match(input, '[0-9]+') AS all_digits,
       regexp_extract(input, 'steamcommunity\.com/(profiles|id)/([A-Za-z0-9_]+)', 2) AS token,
       right(input, 8) AS last8,
       substring(input, 1, 50) AS first50,
       'User_' || right(input, 8) AS placeholder,
       'https://steamcommunity.com/profiles/' || input AS profile_link
FROM (SELECT DISTINCT session_id, input_pos, input, parsed_at FROM accounts)
