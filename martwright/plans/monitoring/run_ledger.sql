WITH starts AS (
    SELECT DISTINCT run_id, written_at AS started_at FROM run_events WHERE status = 'running'
),
finishes AS (
    SELECT *
    FROM run_events
    WHERE status <> 'running'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, status) = 1
)
SELECT
    run_id,
    started_at,
    written_at AS finished_at,
    coalesce(status, 'running') AS status,
    rows_loaded,
    error
FROM starts LEFT JOIN finishes USING (run_id)
