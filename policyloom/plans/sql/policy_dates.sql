-- Each policy's conversion, issue and paid-to dates.
SELECT DISTINCT * EXCLUDE (header_id) FROM {header_dates}
