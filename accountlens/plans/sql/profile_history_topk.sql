-- profile_history_topk
WITH
-- @include summary
SELECT * FROM history_topk
