SELECT count(DISTINCT run_id) AS runs
FROM run_events
WHERE status = 'running' AND written_at > '2024-03-30 00:00:00+00'
