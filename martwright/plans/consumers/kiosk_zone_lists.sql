-- uses: plans/consumers/judged_requests
-- uses: plans/taxi/taxi_zones
SELECT
    request_id,
    verdict = 'allowed' AS allowed,
    if(verdict = 'allowed', coalesce((
        SELECT list(struct_pack(zone_id, zone_name, borough) ORDER BY zone_name, zone_id)[:4]
        FROM taxi_zones
        WHERE borough = borough_claim
    ), []), NULL) AS zones
FROM judged_requests
WHERE role = 'kiosk' AND op = 'select' AND target_table = 'taxi_zones'
