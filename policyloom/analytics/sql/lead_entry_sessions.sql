-- Each referrer's runs of leads without a pause of more than 30 minutes.
WITH marked AS (
    SELECT *, created > lag(created) OVER (PARTITION BY x_lg_id ORDER BY created) + INTERVAL 30 MINUTE AS after_pause
    FROM {leads}
    WHERE x_lg_id IS NOT NULL AND created IS NOT NULL
)
SELECT
    x_lg_id, min(created) AS session_start, max(created) AS session_end,
    count(DISTINCT row_id) AS lead_count, count(DISTINCT row_id) FILTER (status_cd = 'Invalid') AS invalid_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY x_lg_id ORDER BY created) AS pauses FROM marked)
GROUP BY x_lg_id, pauses
