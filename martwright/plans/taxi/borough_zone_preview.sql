-- uses: plans/taxi/busiest_days_per_zone
SELECT * FROM busiest_days_per_zone WHERE borough = 'Velmark' ORDER BY zone_id, zone_name LIMIT 3
