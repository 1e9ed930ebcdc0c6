-- Amount of each synthetic sponsor row: its own when set, else quantity times the price on its as-of date, else 0.
WITH s AS (
    SELECT DISTINCT txn_id, cusip, as_of_date, quantity, amount FROM sponsor_txns WHERE synthetic
), sec AS (
    SELECT upper(rtrim(cusip)) AS cusip, max(security_id) AS security_id
    FROM security_versions WHERE cusip IS NOT NULL GROUP BY 1
), px AS (
    SELECT security_id, price_date, max(price) AS price FROM security_prices GROUP BY 1, 2
)
SELECT s.txn_id,
       CAST(CASE WHEN s.amount IS NOT NULL AND s.amount <> 0 THEN s.amount
                 WHEN s.quantity IS NOT NULL AND px.price IS NOT NULL THEN s.quantity * px.price
                 ELSE 0 END AS DECIMAL(38, 4)) AS amount_out
FROM s
LEFT JOIN sec ON sec.cusip = upper(rtrim(s.cusip))
LEFT JOIN px ON px.security_id = sec.security_id AND px.price_date = s.as_of_date
