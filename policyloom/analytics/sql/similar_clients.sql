-- Clients of one birth date whose names are equal, or equal around one position. Slices count code points.
WITH people AS (
    SELECT DISTINCT clntnum, cltdob, upper(trim(lgivname, ' ') || ' ' || trim(lsurname, ' ')) AS name
    FROM {client}
    WHERE {ymd:cltdob} IS NOT NULL AND trim(lgivname, ' ') <> '' AND trim(lsurname, ' ') <> ''
),
compared AS (
    SELECT
        a.clntnum AS clntnum_a, b.clntnum AS clntnum_b, a.name AS one, b.name AS other,
        unnest(generate_series(1, length(a.name) + 1)) AS place
    FROM people a
    JOIN people b ON a.cltdob = b.cltdob AND a.clntnum < b.clntnum
)
SELECT clntnum_a, clntnum_b, min((one <> other)::INT) AS edit_distance
FROM compared
WHERE left(one, place - 1) = left(other, place - 1)
    AND (
        substr(one, place + 1) IN (substr(other, place), substr(other, place + 1))
        OR substr(one, place) = substr(other, place + 1)
    )
GROUP BY clntnum_a, clntnum_b
