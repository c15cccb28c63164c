-- uses: plans/monitoring/latest_runs
SELECT position, run_id, status, rows_loaded FROM latest_runs
