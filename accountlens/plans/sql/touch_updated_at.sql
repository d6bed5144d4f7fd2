-- Which session rows an ingest changed, stamped with the latest landing time.
WITH
-- @include landed
-- @include sessions
SELECT id, added OR touched AS touched,
       CASE WHEN added THEN (SELECT max(landed_at) FROM runs) ELSE created_at END AS created_at,
       CASE WHEN added OR touched THEN (SELECT max(landed_at) FROM runs) ELSE updated_at END AS updated_at
FROM closed
