-- The demographics and cleaned identifiers of each policy's owner.
SELECT DISTINCT * EXCLUDE (header_id) FROM {header_owners}
