-- The leads and the rejected leads per day and partner.
SELECT
    created::DATE AS lead_day, x_channel_partner, count(DISTINCT row_id) AS lead_count,
    count(DISTINCT row_id) FILTER (
        status_cd IS NULL OR status_cd IN ('System Positive Closure', 'Invalid')
    ) AS excluded_count
FROM {leads}
WHERE created IS NOT NULL
GROUP BY lead_day, x_channel_partner
