-- The leads whose offer became an application within thirty days.
SELECT DISTINCT row_id, pos_application_rk, offer_num, created, record_created_dt
FROM {leads}
JOIN {applications} ON pos_application_no = offer_num
WHERE record_created_dt BETWEEN created AND created + INTERVAL 720 HOUR
