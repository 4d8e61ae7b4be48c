-- The attributed proposals of December 2019, once per header.
SELECT chdrnum
FROM {proposal} p
JOIN {policies} h USING (chdrnum)
WHERE p.chdrcoy = 2 AND NOT regexp_matches(chdrnum, '^[789]') AND h.cnttype <> 'SPG'
    AND {ymd:p.hpropdte} BETWEEN DATE '2019-12-01' AND DATE '2019-12-31'
