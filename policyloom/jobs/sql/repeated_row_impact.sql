-- The values of a policy and column that the report has only with, or only without, repeated source rows.
SELECT policy_no, column_name, min(side) AS only_in, value_text
FROM (
    SELECT 'delivered' AS side, COLUMNS(*)::TEXT FROM {policy_report}
    UNION ALL
    SELECT 'cleaned' AS side, COLUMNS(*)::TEXT FROM {report_without_repeats}
) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (side, policy_no))))
GROUP BY policy_no, column_name, value_text
HAVING count(DISTINCT side) = 1
