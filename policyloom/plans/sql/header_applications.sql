-- The incomes, channel and application status that each header yields, all following one application.
SELECT DISTINCT
    header_id, h.policy_no,
    if(declared.zyearinc01 <= 0, coalesce(annual_income, 0), declared.zyearinc01)::DECIMAL(18, 2) AS income01,
    coalesce(yearly_income, 0)::DECIMAL(18, 2) AS income02,
    CASE
        WHEN mapped.channel = 'Aggregators' THEN 'Strategic Alliances'
        WHEN mapped.app_no IS NOT NULL THEN 'TEMP_SCHEMA_1'
        ELSE coalesce(by_hand.channel, by_agent.channel)
    END AS channel,
    CASE
        WHEN mapped.channel IN ('Omni Channel', 'Self Sourced', 'Telemarketing CVM', 'QROPS') THEN mapped.channel
        WHEN mapped.app_no IS NOT NULL THEN 'Others'
        ELSE coalesce(by_hand.sub_channel, by_agent.sub_channel)
    END AS sub_channel,
    a.application_status_rk
FROM {numbered_headers} h
JOIN {report_application} link ON link.policy_no = h.policy_no
LEFT JOIN {app_channel} mapped ON mapped.app_no = link.application_no
LEFT JOIN {override} by_hand ON by_hand.chdrnum = h.chdrnum
LEFT JOIN {hierarchy} by_agent ON by_agent.agntnum = h.agntnum
LEFT JOIN {newest_incomes} declared ON declared.clntnum = h.cownnum
LEFT JOIN {applications} a ON a.pos_application_no = link.application_no
LEFT JOIN (FROM {party_role} WHERE party_role_rk = 27578) USING (pos_application_rk)
LEFT JOIN {party} USING (party_rk)
LEFT JOIN {party_detail} USING (party_rk)
