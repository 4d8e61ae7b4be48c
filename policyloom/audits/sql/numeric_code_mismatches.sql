-- The codes that equal the expected one as a number but not as text.
WITH codes (column_name, found_code, expected_code) AS (
    SELECT 'agent.agntcoy', agntcoy, '2' FROM {agent}
    UNION ALL SELECT 'assignments.subty', subty, '0050' FROM {assignments}
    UNION ALL SELECT 'group_member.dpntno', dpntno, '00' FROM {group_member}
    UNION ALL SELECT 'covers.rider', rider, '00' FROM covers
    UNION ALL
    SELECT 'distributor.fls_cd', fls_cd, pernr::TEXT
    FROM {distributor}
    JOIN (SELECT DISTINCT pernr FROM {assignments}) ON pernr = try_cast(fls_cd AS BIGINT)
)
SELECT *, count(*) AS row_count
FROM codes
WHERE regexp_full_match(found_code, '[0-9]+') AND length(found_code) <= 18
    AND try_cast(found_code AS BIGINT) = expected_code::BIGINT AND found_code <> expected_code
GROUP BY ALL
