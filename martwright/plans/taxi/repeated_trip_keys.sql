SELECT
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at,
    pulocationid AS pu_zone_id,
    dolocationid AS do_zone_id,
    count(*) AS row_count,
    count(DISTINCT source_url) AS files,
    count(*) FILTER (total_amount < 0) AS refund_rows,
    count(*) - count(total_amount) AS unpriced_rows
FROM trip_records
WHERE COLUMNS('^(vendorid|tpep_.*|..locationid)$') IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
