-- uses: plans/monitoring/numbered_runs
SELECT
    position,
    run_id,
    status,
    started_at,
    round(micros * 0.000001, 1)::DECIMAL(18, 1) AS duration_s,
    rows_loaded,
    error[:80] AS error
FROM numbered_runs
WHERE position <= 10
