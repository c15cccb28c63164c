-- uses: plans/taxi/zone_daily_stats
SELECT * FROM zone_daily_stats WHERE day = '2024-01-31'
