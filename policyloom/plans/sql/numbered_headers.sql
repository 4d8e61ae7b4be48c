-- The distinct policy headers with an id, so that the rows that one header yields can be combined.
SELECT row_number() OVER (ORDER BY header) AS header_id, chdrnum AS policy_no, chdrnum LIKE '9%' AS is_group, *
FROM (SELECT DISTINCT * FROM {policies}) header
