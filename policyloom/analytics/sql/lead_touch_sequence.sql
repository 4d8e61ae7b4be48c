-- The leads of each offer in order.
SELECT
    offer_num, row_id, created, x_lg_id,
    row_number() OVER touches AS touch_no,
    count(*) OVER (PARTITION BY offer_num) AS touch_count,
    (epoch_us(created) - epoch_us(lag(created) OVER touches)) // 1000000 AS gap_seconds,
    CASE WHEN touch_no > 1 THEN x_lg_id IS DISTINCT FROM lag(x_lg_id) OVER touches END AS referrer_changed
FROM (
    SELECT offer_num, row_id, min(created) AS created, min(x_lg_id) AS x_lg_id
    FROM {leads}
    WHERE offer_num IS NOT NULL AND created IS NOT NULL
    GROUP BY offer_num, row_id
)
WINDOW touches AS (PARTITION BY offer_num ORDER BY created, row_id)
