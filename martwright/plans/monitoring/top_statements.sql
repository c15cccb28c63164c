-- Times are summed as printed, in whole billionths, and the mean is rounded by integer division.
WITH totals AS (
    SELECT
        query_text AS whole_text,
        count(*) AS calls,
        sum(if(isfinite(exec_ms), exec_ms, NULL)::VARCHAR::DECIMAL(28, 9)) AS total,
        (total::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nanos,
        count(*) FILTER (isfinite(exec_ms)) * 10000000::HUGEINT AS mean_unit,
        sum(row_count)::BIGINT AS total_rows
    FROM statement_log
    WHERE NOT regexp_matches(query_text, 'pg.(stat|catalog)', 'is')
    GROUP BY query_text
)
SELECT
    (row_number() OVER (ORDER BY calls DESC, whole_text))::INTEGER AS position,
    calls,
    round(total, 1)::DECIMAL(24, 1) AS total_ms,
    ((sign(nanos) * ((2 * abs(nanos) + mean_unit) // (2 * mean_unit)))::BIGINT
        * 0.01)::DECIMAL(24, 2) AS mean_ms,
    total_rows,
    whole_text[:160] AS query_text
FROM totals
QUALIFY position <= 15
