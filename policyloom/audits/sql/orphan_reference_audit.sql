-- The values of each link that their master lacks.
WITH orphans (link_name, missing_value) AS (
    SELECT 'owner', cownnum FROM {policies} ANTI JOIN {client} ON clntnum = cownnum
    UNION ALL SELECT 'agent', agntnum FROM {policies} ANTI JOIN {hierarchy} USING (agntnum)
    UNION ALL SELECT 'product', cnttype FROM {policies} ANTI JOIN {product} USING (cnttype)
    UNION ALL SELECT 'proposal', chdrnum FROM {proposal} ANTI JOIN {policies} USING (chdrnum)
    UNION ALL SELECT 'receipt', ttmprcno FROM {receipt} ANTI JOIN {applications} ON pos_application_no = ttmprcno
    UNION ALL SELECT 'distributor', pos_application_rk::TEXT
        FROM {distributor} ANTI JOIN {applications} USING (pos_application_rk)
    UNION ALL SELECT 'party', party_rk::TEXT FROM {party_role} ANTI JOIN {party} USING (party_rk)
    UNION ALL SELECT 'user', x_lg_id FROM {leads} ANTI JOIN {lead_user} ON par_row_id = x_lg_id
    UNION ALL SELECT 'campaign', src_id FROM {leads} ANTI JOIN {campaign} c ON c.row_id = src_id
)
SELECT link_name, missing_value, count(*) AS row_count
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
