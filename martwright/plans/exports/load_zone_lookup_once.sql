SELECT
    locationid AS zone_id,
    nullif(borough, '') AS borough,
    nullif(zone, '') AS zone_name,
    nullif(service_zone, '') AS service_zone
FROM zone_lookup
