-- Each policy's application number with its login and received days.
SELECT DISTINCT
    link.policy_no, application_no,
    {shown:a.proposal_dt} AS login_dt, {shown:a.proposal_received_dt} AS proposal_received_dt
FROM {report_application} link
LEFT JOIN {applications} a ON a.pos_application_no = link.application_no
