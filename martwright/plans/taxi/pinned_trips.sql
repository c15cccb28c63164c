-- The trips picked up in the pinned months, with their measures as printed, in whole billionths.
SELECT
    *,
    tpep_pickup_datetime::DATE AS day,
    total_amount::VARCHAR::DECIMAL(28, 9) AS amount,
    (trip_distance::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_miles,
    (fare_amount::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_fare,
    (tip_amount::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_tip,
    regexp_extract(source_url, '^https://trips\.example/tripdata_(2024-0[123])\.parquet$', 1)
        AS file_month
FROM trip_records
WHERE tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-04-01'
