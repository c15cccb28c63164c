SELECT
    *,
    row_number() OVER (
        PARTITION BY sampled_at ORDER BY connections DESC, application, state
    )::INTEGER AS position
FROM (
    SELECT
        sampled_at,
        if(length(application_name) > 0, application_name, '(unnamed)') AS application,
        ifnull(state, '-') AS state,
        count(*) AS connections
    FROM db_sessions
    WHERE datname = 'postgres'
    GROUP BY ALL
)
