-- Each policy's two income figures.
SELECT DISTINCT policy_no, income01, income02 FROM {header_applications}
