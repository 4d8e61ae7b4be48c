-- Each client's changes of income as validity intervals.
SELECT
    clntnum, datime AS valid_from, lead(datime) OVER history AS valid_to, income,
    (row_number() OVER history)::INT AS version_no
FROM (
    FROM (SELECT clntnum, datime, max(zyearinc01) AS income FROM {income} WHERE datime IS NOT NULL GROUP BY ALL)
    QUALIFY [income] IS DISTINCT FROM lag([income]) OVER (PARTITION BY clntnum ORDER BY datime)
)
WINDOW history AS (PARTITION BY clntnum ORDER BY datime)
