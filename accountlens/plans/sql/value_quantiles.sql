-- Exact interpolated quantiles of the accounts' total values in each stored run.
SELECT r.id AS session_id, count(v.total) AS accounts,
       quantile_cont(v.total, 0.25) AS q25, quantile_cont(v.total, 0.5) AS q50,
       quantile_cont(v.total, 0.75) AS q75, quantile_cont(v.total, 0.9) AS q90
FROM parse_sessions r
LEFT JOIN (
    SELECT s.session_id, CAST(s.library_value + s.inventory_value AS DOUBLE) AS total
    FROM profile_snapshots s JOIN profiles p ON p.id = s.profile_id
) v ON v.session_id = r.id
GROUP BY r.id
