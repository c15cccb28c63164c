-- uses: plans/monitoring/run_ledger
WITH documents AS (
    SELECT
        run_id,
        started_at,
        if(json_valid(rows_loaded), rows_loaded, NULL)::JSON AS document,
        unnest(['taxi_zones', 'zone_daily_stats', 'payment_daily_stats']) AS mart
    FROM run_ledger
    WHERE status = 'success'
),
counts AS (
    SELECT *, (document ->> mart)::BIGINT AS new_rows
    FROM documents
    WHERE json_type(document -> mart) IN ('BIGINT', 'UBIGINT')
)
SELECT
    run_id,
    mart,
    started_at,
    lag(run_id) OVER history AS previous_run_id,
    lag(new_rows) OVER history AS old_rows,
    new_rows
FROM counts
WINDOW history AS (PARTITION BY mart ORDER BY started_at, run_id)
QUALIFY old_rows > 0 AND new_rows::HUGEINT * 2 < old_rows
