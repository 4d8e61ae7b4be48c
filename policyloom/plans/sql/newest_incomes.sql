-- Each client's newest income declarations.
FROM {income} QUALIFY rank() OVER (PARTITION BY clntnum ORDER BY datime DESC NULLS FIRST) = 1
