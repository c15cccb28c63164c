SELECT
    query_text,
    count(*) AS calls,
    sum(exec_ms) FILTER (isfinite(exec_ms)) AS total_ms,
    avg(exec_ms) FILTER (isfinite(exec_ms)) AS mean_ms,
    sum(row_count)::BIGINT AS total_rows
FROM statement_log
GROUP BY query_text
