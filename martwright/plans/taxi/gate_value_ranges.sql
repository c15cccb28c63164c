-- Adding zero times a value makes a rule null, and so not violated, where that value is null.
WITH judged AS (
    SELECT
        source_url,
        unnest(['low_fare', 'high_tip', 'distance', 'total', 'time_order']) AS rule_name,
        unnest([
            NOT isfinite(fare_amount) OR fare_amount < 1,
            isnan(0 * fare_amount + 0 * tip_amount)
                OR (fare_amount >= 1 AND tip_amount / fare_amount > 10),
            trip_distance NOT BETWEEN 0 AND 200,
            total_amount NOT BETWEEN 0 AND 1000,
            tpep_dropoff_datetime < tpep_pickup_datetime
        ]) AS is_violated
    FROM trip_records
)
SELECT
    source_url,
    rule_name,
    count(*) AS row_count,
    count(*) FILTER (is_violated) AS violations,
    violations <= row_count // 100 AS passed
FROM judged
GROUP BY source_url, rule_name
