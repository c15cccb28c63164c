SELECT
    source_url,
    CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
        WHEN tpep_pickup_datetime < '2024-01-01' THEN 'before'
        WHEN tpep_pickup_datetime >= '2024-04-01' THEN 'after'
        WHEN ends_with(source_url, strftime(tpep_pickup_datetime, '_%Y-%m.parquet'))
            THEN 'own_month'
        ELSE 'other_month'
    END AS placement,
    count(*) AS trips,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup
FROM trip_records
GROUP BY ALL
