-- The columns in which the report rows of one policy differ.
SELECT policy_no, column_name, count(DISTINCT [cell]) AS value_count, count(*) AS policy_rows
FROM (SELECT COLUMNS(*)::TEXT FROM {policy_report})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (policy_no))))
GROUP BY policy_no, column_name
HAVING value_count > 1
