-- Counting the successes before a run gives a stretch and the success that ends it one number.
-- uses: plans/monitoring/run_ledger
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (status = 'success') OVER (
            ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stretch
    FROM run_ledger
)
SELECT
    max(run_id) FILTER (status = 'success') AS recovered_by,
    max(finished_at) FILTER (status = 'success') AS recovered_at,
    min(started_at) AS began_at,
    count(*) FILTER (status <> 'success') AS lost_runs,
    count(*) FILTER (status = 'running') AS unfinished_runs
FROM numbered
GROUP BY stretch
HAVING lost_runs > 0
