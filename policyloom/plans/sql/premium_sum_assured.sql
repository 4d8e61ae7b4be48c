-- Each policy's premium and sum assured.
SELECT DISTINCT * EXCLUDE (header_id) FROM {header_amounts}
