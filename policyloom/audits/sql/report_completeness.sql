-- The missing values of each report column per conversion month.
SELECT conversion_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    null_count / row_count AS null_share
FROM (
    SELECT strftime(strptime(conversion_dt, '%d/%m/%Y'), '%Y-%m') AS conversion_month, COLUMNS(*)::TEXT
    FROM {policy_report}
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (conversion_month))))
GROUP BY conversion_month, column_name
