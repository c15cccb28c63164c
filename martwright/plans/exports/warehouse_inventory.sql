-- uses: plans/exports/staged_totals
WITH listed(section, layer, name, row_count) AS (
    SELECT 1, 'raw', 'trips', coalesce(sum(row_count), 0) FROM ingested_files
    UNION ALL SELECT 1, 'raw', 'zones', count(*) FROM zone_lookup
    UNION ALL SELECT 2, 'marts', mart, row_count FROM staged_totals WHERE is_staged
    UNION ALL SELECT 3, 'files', 'zone_lookup.csv', count(*) FROM zone_lookup
    UNION ALL SELECT 4, 'files', parse_filename(source_url), row_count FROM ingested_files
)
SELECT
    (row_number() OVER (ORDER BY section, name))::INTEGER AS position,
    layer,
    name,
    row_count::BIGINT AS row_count
FROM listed
