-- uses: plans/monitoring/statement_stats
SELECT count(*) AS statements FROM statement_stats
