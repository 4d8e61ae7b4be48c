-- The assignments that are agent numbers, with the number padded.
SELECT pernr, subty, begda, endda, {padded:usrid} AS agntnum
FROM {assignments}
WHERE subty = '0050'
