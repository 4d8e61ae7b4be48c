-- Unbroken spells: each starts on a day whose eve no interval covers, and takes the intervals up to the next start.
WITH held AS (SELECT DISTINCT * FROM {agent_assignments} WHERE begda <= endda AND agntnum IS NOT NULL),
starts AS (
    SELECT DISTINCT pernr, agntnum, begda AS spell_from
    FROM held h
    WHERE NOT EXISTS (
        FROM held o WHERE o.pernr = h.pernr AND o.agntnum = h.agntnum AND h.begda - 1 BETWEEN o.begda AND o.endda
    )
)
SELECT
    h.pernr, h.agntnum, spell_from, max(endda) AS spell_to, count(*) AS interval_count,
    (max(endda)::TEXT LIKE '%99-12-31')::INT AS open_ended
FROM held h
ASOF JOIN starts s ON s.pernr = h.pernr AND s.agntnum = h.agntnum AND h.begda >= s.spell_from
GROUP BY h.pernr, h.agntnum, spell_from
