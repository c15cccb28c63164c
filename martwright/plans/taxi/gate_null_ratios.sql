WITH filled AS (
    SELECT
        source_url,
        count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (source_url, store_and_fwd_flag, tolls_amount)))
    FROM trip_records
    GROUP BY source_url
)
SELECT
    source_url,
    column_name,
    row_count,
    row_count - filled_rows AS null_rows,
    null_rows / row_count AS null_ratio,
    null_rows <= row_count // 100 AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (source_url, row_count))
    INTO NAME column_name VALUE filled_rows
)
