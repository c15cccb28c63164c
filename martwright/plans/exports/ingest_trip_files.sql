SELECT
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at,
    round_even(passenger_count, 0)::INTEGER AS passenger_count,
    trip_distance AS trip_distance_miles,
    pulocationid AS pu_zone_id,
    dolocationid AS do_zone_id,
    payment_type::INTEGER AS payment_type,
    fare_amount,
    tip_amount,
    total_amount,
    string_split(source_url, '/')[-1] AS source_file
FROM trip_records
