-- The zone mart built from different sets of files. Means are rounded by integer division.
-- uses: plans/taxi/pinned_trips
WITH file_sets(file_set, months) AS (
    VALUES
        ('any', NULL),
        ('pinned', ['2024-01', '2024-02', '2024-03']),
        ('without_february', ['2024-01', '2024-03']),
        ('without_march', ['2024-01', '2024-02'])
),
sums AS (
    SELECT
        file_set,
        locationid AS zone_id,
        day,
        count(*) AS trips,
        sum(amount) AS revenue,
        sum(nano_miles) * 160934 AS distance,
        count(nano_miles) * 100000000000::HUGEINT AS distance_unit,
        sum(if(nano_fare >= 1000000000,
               least(nano_tip * 100000000000000000000 // nano_fare, 1000000000000000000000),
               NULL)) AS ratio,
        count(*) FILTER (nano_fare >= 1000000000) * 10000000000000000::HUGEINT AS ratio_unit
    FROM pinned_trips
    JOIN zone_lookup ON locationid = pulocationid
    JOIN file_sets ON months IS NULL OR list_contains(months, file_month)
    GROUP BY ALL
)
SELECT
    file_set,
    zone_id,
    day,
    trips,
    round(revenue, 2)::DECIMAL(14, 2) AS total_revenue,
    ((sign(distance) * ((2 * abs(distance) + distance_unit) // (2 * distance_unit)))::BIGINT
        * 0.001)::DECIMAL(8, 3) AS avg_distance_km,
    -- Each quotient was cut short by under one unit, which adding the trips gives back.
    ((sign(ratio) * ((2 * (abs(ratio) + trips) + ratio_unit) // (2 * ratio_unit)))::BIGINT
        * 0.0001)::DECIMAL(6, 4) AS avg_tip_pct
FROM sums
