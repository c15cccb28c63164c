-- uses: plans/monitoring/recent_runs_report
-- uses: plans/monitoring/connections_by_state
-- uses: plans/monitoring/top_statements
-- uses: plans/taxi/trips_per_day
-- uses: plans/taxi/revenue_by_borough
WITH latest_poll AS (
    SELECT * FROM connections_by_state WHERE sampled_at = (SELECT max(sampled_at) FROM db_sessions)
)
SELECT
    (SELECT status FROM numbered_runs WHERE position = 1) AS last_status,
    (SELECT count(*) FROM run_ledger WHERE started_at > '2024-03-30 00:00:00+00') AS runs_24h,
    (SELECT coalesce(sum(connections), 0)::BIGINT FROM latest_poll) AS connections,
    (SELECT count(*) FROM (SELECT DISTINCT query_text FROM statement_log)) AS statements,
    (SELECT count(*) FROM recent_runs_report) AS run_rows,
    (SELECT count(*) FROM latest_poll) AS connection_rows,
    (SELECT count(*) FROM top_statements) AS statement_rows,
    (SELECT count(*) FROM trips_per_day) AS day_rows,
    (SELECT count(*) FROM revenue_by_borough) AS borough_rows
