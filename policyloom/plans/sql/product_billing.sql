-- Each policy's product attributes and billing details.
SELECT DISTINCT * EXCLUDE (header_id) FROM {header_billing}
