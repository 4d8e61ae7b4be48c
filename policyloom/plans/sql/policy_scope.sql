-- The number of each attributed proposal, once per header; null for every other proposal.
SELECT h.chdrnum
FROM (SELECT CASE WHEN chdrcoy = 2 AND NOT regexp_matches(chdrnum, '^[789]') THEN chdrnum END AS wanted FROM {proposal})
LEFT JOIN (FROM {policies} WHERE cnttype <> 'SPG') h ON h.chdrnum = wanted
