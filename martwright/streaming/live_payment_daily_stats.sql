-- uses: plans/taxi/payment_daily_stats
SELECT * FROM payment_daily_stats
