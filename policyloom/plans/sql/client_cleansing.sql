-- Every client's standardised name, phones, e-mail and tax id.
SELECT DISTINCT
    clntnum,
    nullif(concat(trim(lgivname, ' ') || ' ', trim(lsurname, ' ')), '') AS client_name,
    {phone:cltphone01} AS cltphone01_clean,
    {phone:cltphone02} AS cltphone02_clean,
    {phone:rmblphone} AS rmblphone_clean,
    nullif(upper(replace(rinternet, ' ', '')), '') AS rinternet_clean,
    {alphanumeric:zpanno} AS zpanno_clean
FROM (SELECT DISTINCT clntnum FROM client_records)
LEFT JOIN {client} USING (clntnum)
LEFT JOIN {contact} USING (clntnum)
LEFT JOIN {tax_id} USING (clntnum)
