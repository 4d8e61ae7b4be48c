-- The measures whose in-force and pending totals differ.
SELECT *, (pending_total - inforce_total)::DECIMAL(38, 2) AS difference
FROM (
    SELECT
        chdrnum,
        unnest(['sumins', 'instprem', 'singp']) AS measure_name,
        unnest([i.sumins, i.instprem, i.singp])::DECIMAL(28, 2) AS inforce_total,
        unnest([p.sumins, p.instprem, p.singp])::DECIMAL(28, 2) AS pending_total
    FROM {inforce_totals} i
    JOIN {pending_totals} p USING (chdrnum)
)
WHERE inforce_total IS DISTINCT FROM pending_total
