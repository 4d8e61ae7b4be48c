-- Each policy's sum assured in cents, shared by lead counts, the remainder going to the earliest lead's referrer.
SELECT chdrnum, lg_code, lead_count, (
    (share + if(place = 1, cents - sum(share) OVER (PARTITION BY chdrnum), 0))::DECIMAL(30, 0) * 0.01
)::DECIMAL(28, 2) AS credit
FROM (
    SELECT
        chdrnum, lg_code, lead_count,
        coalesce(sumins * 100, 0)::HUGEINT AS cents,
        cents * lead_count // sum(lead_count) OVER (PARTITION BY chdrnum) AS share,
        row_number() OVER (PARTITION BY chdrnum ORDER BY first_lead, lg_code) AS place
    FROM (
        SELECT chdrnum, lg_code, count(DISTINCT row_id) AS lead_count, min(row_id) AS first_lead
        FROM (
            SELECT chdrnum, lg_code, row_id
            FROM {policy_application} JOIN {acceptable_leads} ON x_proposal_num = chdrnum
            UNION ALL
            SELECT chdrnum, lg_code, row_id
            FROM {policy_application} JOIN {acceptable_leads} ON offer_num = pos_application_no
        )
        GROUP BY chdrnum, lg_code
    )
    LEFT JOIN {inforce_totals} USING (chdrnum)
)
