-- Each owner's individual sum assured in force against their newest income.
SELECT *, CASE WHEN income > 0 THEN sum_assured::DOUBLE / income::DOUBLE END AS income_multiple
FROM (
    SELECT cownnum, count(*) AS policy_count, coalesce(sum(sumins), 0) AS sum_assured
    FROM (SELECT DISTINCT chdrnum, cownnum FROM {policies} WHERE statcode = 'IF' AND chdrnum NOT LIKE '9%')
    LEFT JOIN {inforce_totals} USING (chdrnum)
    WHERE cownnum IS NOT NULL
    GROUP BY cownnum
)
LEFT JOIN (SELECT clntnum AS cownnum, max(zyearinc01) AS income FROM {newest_incomes} GROUP BY clntnum) USING (cownnum)
