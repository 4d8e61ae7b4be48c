-- The owners of each pair of products, and the lift over chance.
WITH held AS (
    SELECT cownnum, cnttype, count(*) OVER (PARTITION BY cnttype) AS owners, count(DISTINCT cownnum) OVER () AS everyone
    FROM (SELECT DISTINCT cownnum, cnttype FROM {policies} WHERE cownnum IS NOT NULL AND cnttype IS NOT NULL)
)
SELECT
    a.cnttype AS product_a, b.cnttype AS product_b, count(*) AS owners_both, a.owners AS owners_a, b.owners AS owners_b,
    count(*) * max(a.everyone) / (a.owners * b.owners) AS lift
FROM held a
JOIN held b ON a.cownnum = b.cownnum AND a.cnttype < b.cnttype
GROUP BY a.cnttype, b.cnttype, a.owners, b.owners
