-- The agents who reach each other through sales to commission payees.
WITH RECURSIVE sales AS (
    SELECT DISTINCT h.agntnum AS seller, p.agntnum AS buyer
    FROM {policies} h
    JOIN {payee} p ON p.payclt = h.cownnum
    WHERE h.agntnum <> p.agntnum
),
reach (seller, buyer) AS (
    FROM sales UNION SELECT r.seller, s.buyer FROM reach r JOIN sales s ON s.seller = r.buyer
)
SELECT seller AS agntnum, min(buyer) AS ring_id, count(*) AS ring_size
FROM (FROM reach INTERSECT SELECT buyer, seller FROM reach)
GROUP BY seller
