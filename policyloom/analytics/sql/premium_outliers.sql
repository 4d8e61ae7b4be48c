-- The policies whose premium is more than ten median absolute deviations from the median of their peers.
WITH premiums AS (
    SELECT DISTINCT chdrnum, cnttype, billfreq, instprem::DECIMAL(28, 2) AS premium
    FROM {policies}
    JOIN {inforce_totals} USING (chdrnum)
    WHERE cnttype IS NOT NULL AND billfreq <> '00' AND instprem IS NOT NULL
),
centred AS (SELECT *, quantile_disc(premium, 0.5) OVER (PARTITION BY cnttype, billfreq) AS median_premium FROM premiums)
SELECT *, (quantile_disc(abs(premium - median_premium), 0.5) OVER peers)::DECIMAL(38, 2) AS median_deviation
FROM centred
WINDOW peers AS (PARTITION BY cnttype, billfreq)
QUALIFY median_deviation > 0 AND abs(premium - median_premium) > 10 * median_deviation
