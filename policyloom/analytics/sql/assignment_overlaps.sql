-- The periods in which two agent numbers of one employee overlap.
WITH held AS (FROM {agent_assignments} WHERE begda <= endda)
SELECT DISTINCT
    pernr, a.agntnum AS agntnum_a, b.agntnum AS agntnum_b,
    greatest(a.begda, b.begda) AS overlap_from, least(a.endda, b.endda) AS overlap_to
FROM held a
JOIN held b USING (pernr)
WHERE a.agntnum < b.agntnum AND overlap_from <= overlap_to
