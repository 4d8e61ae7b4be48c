-- How far each source's key, its first cell, is from unique.
SELECT
    source_name,
    sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) AS distinct_keys,
    count(key) FILTER (copies > 1) AS repeated_keys,
    count(key) FILTER (versions > 1) AS conflicting_keys,
    coalesce(max(copies) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (
    SELECT source_name, cells[1] AS key, count(*) AS copies, count(DISTINCT cells) AS versions
    FROM {source_rows}
    GROUP BY ALL
)
GROUP BY source_name
