SELECT
    url AS source_url,
    (SELECT count(*) FROM trip_records AS trips WHERE trips.source_url = url) AS row_count,
    (SELECT count(*) >= 1000 FROM trip_records AS trips WHERE trips.source_url = url) AS passed
FROM (SELECT 'https://trips.example/tripdata_2024-0' || range || '.parquet' AS url FROM range(1, 6))
