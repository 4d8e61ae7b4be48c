-- Each attributed policy's application, lead and representative.
SELECT * EXCLUDE (rule_no) FROM {attribution_decisions}
