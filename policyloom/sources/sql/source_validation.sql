-- The malformed dates and agent codes, with the number of rows that hold each.
WITH dates (source_name, record_key, column_name, bad_value) AS (
    SELECT 'policies', chdrnum, 'ptdate', ptdate FROM {policies}
    UNION ALL SELECT 'proposal', chdrnum, 'hpropdte', hpropdte FROM {proposal}
    UNION ALL SELECT 'proposal', chdrnum, 'hoissdte', hoissdte FROM {proposal}
    UNION ALL SELECT 'proposal', chdrnum, 'hissdte', hissdte FROM {proposal}
    UNION ALL SELECT 'group_member', chdrnum, 'ptdate', ptdate FROM {group_member}
    UNION ALL SELECT 'inforce', chdrnum, 'risk_cess_date', risk_cess_date FROM {inforce}
    UNION ALL SELECT 'inforce', chdrnum, 'prem_cess_date', prem_cess_date FROM {inforce}
    UNION ALL SELECT 'pending', chdrnum, 'risk_cess_date', risk_cess_date FROM {pending}
    UNION ALL SELECT 'pending', chdrnum, 'prem_cess_date', prem_cess_date FROM {pending}
),
failures AS (
    SELECT *, 'bad_date' AS problem FROM dates WHERE bad_value NOT IN ('0', '99999999') AND {ymd:bad_value} IS NULL
    UNION ALL
    SELECT 'client', clntnum, 'cltdob', cltdob, 'bad_date'
    FROM {client}
    WHERE cltdob IS NOT NULL AND {ymd:cltdob} IS NULL
    UNION ALL
    SELECT 'group_txn', chdrnum, 'transaction_date', transaction_date, 'bad_date'
    FROM {group_txn}
    WHERE transaction_date <> '0' AND {ymd:('20' || transaction_date)} IS NULL
    UNION ALL
    SELECT 'assignments', pernr::TEXT, 'usrid', usrid, 'bad_code'
    FROM {assignments}
    WHERE subty = '0050' AND length(usrid) < 8 AND regexp_matches(usrid, '[^0-9]')
)
SELECT source_name, column_name, record_key, bad_value, problem, count(*) AS row_count
FROM failures
GROUP BY ALL
