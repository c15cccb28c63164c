-- uses: plans/monitoring/numbered_runs
SELECT position, run_id, status, started_at, finished_at, rows_loaded, error
FROM numbered_runs
WHERE position <= 5
