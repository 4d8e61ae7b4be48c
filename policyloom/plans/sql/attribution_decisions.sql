-- The attribution of each policy, with the number of the first rule that holds for it.
SELECT
    credit.*,
    list_position([
        h.repnum IS NOT NULL,
        mapping.lg_to_be_mapped_to = 'REPNUM',
        mapping.brnch_cd_to_be_mapped_to = 'REPNUM',
        sold.sub_channel = 'BCSS' OR starts_with(sold.channel, 'Brokers'),
        true
    ], true)::INT AS rule_no,
    [
        h.repnum, coalesce(d.lg_cd, credit.lg_code), credit.branch_code, resolved.fls_agency_cd, d.lg_cd
    ][rule_no] AS repnum,
    d.lg_cd, sold.channel, sold.sub_channel
FROM {lead_attribution} credit
LEFT JOIN {policies} h USING (chdrnum)
LEFT JOIN {mapping_rule} mapping USING (agntnum)
LEFT JOIN {agent_channel} sold USING (agntnum)
LEFT JOIN {applications} USING (pos_application_no)
LEFT JOIN {distributor} d USING (pos_application_rk)
LEFT JOIN {agency_code_resolution} resolved USING (pos_application_rk)
