-- uses: plans/taxi/zone_daily_stats
-- uses: plans/taxi/payment_daily_stats
WITH payments AS (
    SELECT day, sum(trips) AS trips, sum(total_amount) AS amount
    FROM payment_daily_stats
    GROUP BY day
),
zones AS (
    SELECT day, sum(trips) AS trips, sum(total_revenue) AS amount FROM zone_daily_stats GROUP BY day
),
unplaced AS (
    SELECT day, count(*) AS trips, round(sum(amount), 2) AS amount
    FROM pinned_trips ANTI JOIN zone_lookup ON locationid = pulocationid
    GROUP BY day
)
SELECT
    day,
    payments.trips::BIGINT AS payment_trips,
    coalesce(zones.trips, 0)::BIGINT AS zone_trips,
    coalesce(unplaced.trips, 0) AS unknown_trips,
    coalesce(payments.amount, 0)::DECIMAL(24, 2) AS payment_amount,
    coalesce(zones.amount, 0)::DECIMAL(24, 2) AS zone_amount,
    coalesce(unplaced.amount, 0)::DECIMAL(24, 2) AS unknown_amount,
    payment_trips = zone_trips + unknown_trips AS balanced
FROM payments LEFT JOIN zones USING (day) LEFT JOIN unplaced USING (day)
