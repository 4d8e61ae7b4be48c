-- Referrer, branch and partner from the policy's lead if it is no newer than the application's, else from that.
SELECT DISTINCT
    chdrnum, pos_application_no, credited[1] AS lg_code, credited[2] AS branch_code, credited[3] AS x_channel_partner
FROM (
    SELECT
        link.*,
        CASE
            WHEN own.created <= applied.created THEN [own.lg_code, own.branch_code, own.x_channel_partner]
            ELSE [applied.lg_code, applied.branch_code, applied.x_channel_partner]
        END AS credited
    FROM {policy_application} link
    LEFT JOIN {first_lead_by_policy} own USING (chdrnum)
    LEFT JOIN {first_lead_by_application} applied USING (pos_application_no)
)
