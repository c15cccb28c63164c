SELECT sampled_at, count(*) FILTER (datname = 'postgres') AS connections
FROM db_sessions
GROUP BY sampled_at
