-- The application numbers that attribution uses for a policy and the report does not.
SELECT
    *,
    (SELECT count(r.application_no) FROM {report_application} r WHERE r.policy_no = lost.policy_no) AS report_numbers
FROM (
    SELECT chdrnum AS policy_no, pos_application_no AS application_no FROM {policy_application}
    EXCEPT
    FROM {report_application}
) lost
WHERE application_no IS NOT NULL
