-- The zone dimension: every row of the lookup.
SELECT locationid AS zone_id, borough, zone AS zone_name, service_zone FROM zone_lookup
