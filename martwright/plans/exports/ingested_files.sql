-- The pinned trip files that a first export accepts: those before the first short one.
-- uses: plans/taxi/gate_min_rows
SELECT source_url, row_count
FROM gate_min_rows
WHERE regexp_matches(source_url, '2024-0[123]')
QUALIFY bool_and(passed) OVER (ORDER BY source_url)
