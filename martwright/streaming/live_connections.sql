-- uses: plans/monitoring/connections_by_state
SELECT application, state, sampled_at, connections
FROM connections_by_state
WHERE sampled_at = (SELECT max(sampled_at) FROM db_sessions)
