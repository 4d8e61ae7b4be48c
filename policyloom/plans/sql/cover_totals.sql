-- Each policy's cover totals: in force, or pending where there is none.
SELECT
    chdrnum, coalesce(i.covers, 0) AS inforce_rows, coalesce(p.covers, 0) AS pending_rows,
    coalesce(i.sumins, p.sumins)::DECIMAL(28, 2) AS sumins_total,
    coalesce(i.instprem, p.instprem)::DECIMAL(28, 2) AS instprem_total,
    coalesce(i.singp, p.singp)::DECIMAL(28, 2) AS singp_total
FROM {inforce_totals} i
FULL JOIN {pending_totals} p USING (chdrnum)
