-- Each application's newest accepted quote.
SELECT DISTINCT pos_application_rk, quote_rk, status_rk, lead_id
FROM {applications}
LEFT JOIN (
    FROM {quote}
    WHERE status_rk IN (28286, 29231)
    QUALIFY rank() OVER (
        PARTITION BY pos_application_rk ORDER BY record_created_dt DESC NULLS FIRST, quote_rk NULLS LAST
    ) = 1
) USING (pos_application_rk)
