-- profile_history
WITH
-- @include summary
SELECT * FROM history
