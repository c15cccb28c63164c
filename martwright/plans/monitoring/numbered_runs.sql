-- All runs, numbered from the newest, with their durations in microseconds.
-- uses: plans/monitoring/run_ledger
SELECT
    (row_number() OVER (ORDER BY started_at DESC, run_id))::INTEGER AS position,
    *,
    epoch_us(finished_at) - epoch_us(started_at) AS micros
FROM run_ledger
