-- The owner's demographics and cleaned identifiers that each header yields.
SELECT DISTINCT
    header_id, policy_no, cownnum AS client_no, marryd, cltsex, {shown:born_on} AS cltdob, occpcode AS occupation_code,
    {phone:rmblphone} AS rmblphone_clean, {alphanumeric:zpanno} AS zpanno_clean
FROM (SELECT *, cownnum AS clntnum FROM {numbered_headers})
LEFT JOIN (SELECT *, {ymd:cltdob} AS born_on FROM {client}) USING (clntnum)
LEFT JOIN {contact} USING (clntnum)
LEFT JOIN {tax_id} USING (clntnum)
