-- Each client with the lowest of all the clients that shared identifiers chain them to.
WITH RECURSIVE identifiers AS (
    SELECT clntnum, 'mobile ' || {phone:rmblphone} AS identifier FROM {contact} WHERE length({phone:rmblphone}) = 10
    UNION SELECT clntnum, 'email ' || upper(replace(rinternet, ' ', '')) FROM {contact} WHERE contains(rinternet, '@')
    UNION SELECT clntnum, 'tax ' || {alphanumeric:zpanno} FROM {tax_id}
),
shared AS (FROM identifiers WHERE identifier IS NOT NULL QUALIFY count(*) OVER (PARTITION BY identifier) <= 20),
reach (clntnum, other) AS (
    SELECT clntnum, clntnum FROM client_records
    UNION
    SELECT r.clntnum, b.clntnum FROM reach r JOIN shared a ON a.clntnum = r.other JOIN shared b USING (identifier)
)
SELECT clntnum, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY clntnum
