-- uses: plans/exports/staged_totals
SELECT
    mart,
    if(is_published, 'success', 'failed') AS status,
    if(is_published, row_count, NULL) AS rows_loaded,
    if(is_published, row_count, 0) AS published_rows,
    if(is_published, trips, NULL)::BIGINT AS trips,
    if(is_published, amount, NULL)::DECIMAL(24, 2) AS amount
FROM staged_totals
