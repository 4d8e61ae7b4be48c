-- The product attributes and billing details that each header yields.
SELECT DISTINCT
    header_id, policy_no, cnttype AS product_cd, product_name, statcode AS policy_status,
    pips_classification AS pips, par_npar_ul AS p_np_ul, lob,
    coalesce(h.billfreq, g.billfreq) AS frequency, coalesce(h.billchnl, g.billchnl) AS payment_channel
FROM {numbered_headers} h
LEFT JOIN {product} USING (cnttype)
LEFT JOIN {group_header} g USING (chdrnum, tranno)
