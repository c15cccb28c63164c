-- uses: plans/monitoring/top_statements
SELECT * FROM top_statements
