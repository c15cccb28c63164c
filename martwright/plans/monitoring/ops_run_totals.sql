-- uses: plans/monitoring/numbered_runs
SELECT
    make_timestamp(epoch_us(started_at))::DATE AS day,
    status,
    count(*) AS runs,
    avg(micros) / 1e6 AS mean_duration_s,
    max(micros) / 1e6 AS max_duration_s
FROM numbered_runs
GROUP BY ALL
