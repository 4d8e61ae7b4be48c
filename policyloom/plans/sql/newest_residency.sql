-- Each policy's newest non-resident flags.
SELECT DISTINCT chdrnum AS policy_no, nriflag AS nri
FROM {residency}
QUALIFY rank() OVER (PARTITION BY chdrnum ORDER BY datime DESC NULLS FIRST) = 1
