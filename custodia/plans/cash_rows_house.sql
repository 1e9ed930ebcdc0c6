-- One cash row per house account pair: minus cash minus margin, NULL as 0, dated 2026-06-30.
SELECT account_id, location_code, max(house_account_no) AS account_no, 0 AS position_source_code,
       CAST(0 AS BIGINT) AS security_id, 'CASH' AS symbol,
       CAST(max(-coalesce(cash_balance, 0) - coalesce(margin_balance, 0)) AS DECIMAL(38, 4)) AS quantity,
       CAST(max(-coalesce(cash_balance, 0) - coalesce(margin_balance, 0)) AS DECIMAL(38, 4)) AS market_value,
       TIMESTAMP '2026-06-30' AS end_price_date
FROM (SELECT DISTINCT * FROM accounts WHERE location_code IN (1, 2))
GROUP BY account_id, location_code
