-- The rows, different rows and null cells of each source.
SELECT
    source_name, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows,
    sum(len(cells) - list_count(cells))::BIGINT AS null_values
FROM {source_rows}
GROUP BY source_name
