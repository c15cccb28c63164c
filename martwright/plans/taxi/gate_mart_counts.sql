WITH dated AS (
    SELECT *, tpep_pickup_datetime::DATE AS day FROM trip_records
),
mart_rows AS (
    SELECT 'taxi_zones' AS mart, NULL::DATE AS day FROM zone_lookup
    UNION ALL
    SELECT 'zone_daily_stats', day
    FROM dated JOIN zone_lookup ON locationid = pulocationid
    GROUP BY day, pulocationid
    UNION ALL
    SELECT 'payment_daily_stats', day
    FROM dated
    GROUP BY day, if(payment_type BETWEEN 1 AND 6, payment_type, 0)
),
candidates(candidate, first_day, final_day) AS (
    VALUES
        ('quarter', DATE '2024-01-01', DATE '2024-03-31'),
        ('january', DATE '2024-01-01', DATE '2024-01-31'),
        ('february', DATE '2024-02-01', DATE '2024-02-29'),
        ('june', DATE '2024-06-01', DATE '2024-06-30')
),
counts AS (
    SELECT
        candidate,
        judged.mart,
        count(mart_rows.mart)
            FILTER (judged.mart = 'taxi_zones' OR day BETWEEN '2024-01-01' AND '2024-02-29')
            AS old_rows,
        count(mart_rows.mart)
            FILTER (judged.mart = 'taxi_zones' OR day BETWEEN first_day AND final_day) AS new_rows
    FROM (
        SELECT *, unnest(['taxi_zones', 'zone_daily_stats', 'payment_daily_stats']) AS mart
        FROM candidates
    ) AS judged
    LEFT JOIN mart_rows ON mart_rows.mart = judged.mart
    GROUP BY candidate, judged.mart
)
SELECT
    *,
    CASE WHEN new_rows = 0 THEN 'empty' WHEN new_rows < old_rows / 2 THEN 'dropped' ELSE 'ok' END
        AS verdict,
    bool_and(verdict = 'ok') OVER (PARTITION BY candidate) AS publishable
FROM counts
