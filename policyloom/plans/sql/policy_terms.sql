-- Each policy's premium-paying term and policy term.
SELECT DISTINCT * EXCLUDE (header_id) FROM {header_terms}
