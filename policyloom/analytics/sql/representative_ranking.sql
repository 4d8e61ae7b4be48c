-- The ten best ranks of representatives in each channel.
SELECT
    channel, repnum, count(*) AS policy_count, coalesce(sum(sumins), 0) AS sum_assured,
    (dense_rank() OVER (PARTITION BY channel ORDER BY sum_assured DESC))::INT AS rank_no
FROM (SELECT DISTINCT channel, repnum, chdrnum FROM {policy_attribution} WHERE repnum IS NOT NULL)
LEFT JOIN {inforce_totals} USING (chdrnum)
GROUP BY channel, repnum
QUALIFY rank_no <= 10
