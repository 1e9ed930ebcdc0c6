-- One cash row per account pair at a cash-bearing direct location: cash plus margin, NULL as 0.
WITH sponsor AS (
    SELECT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_type)) AS type, max(as_of_date) AS d
    FROM feed_dates WHERE upper(rtrim(feed)) = 'SPONSOR' AND as_of_date IS NOT NULL GROUP BY 1, 2
), fund AS (
    SELECT max(as_of_date) AS d FROM feed_dates WHERE upper(rtrim(feed)) = 'NETWORKED_FUND'
), own AS (
    SELECT account_id, location_code, max(as_of_date) AS own, max(sponsor_code) AS code, max(sponsor_type) AS type
    FROM accounts GROUP BY account_id, location_code
), dated AS (
    SELECT o.account_id, o.location_code,
           CASE WHEN o.location_code = 128 THEN (SELECT d FROM fund) ELSE coalesce(s.d, o.own) END AS as_of_date
    FROM own o LEFT JOIN sponsor s ON s.code = upper(rtrim(o.code)) AND s.type = upper(rtrim(o.type))
)
SELECT a.account_id, a.location_code, max(a.sponsor_account_no) AS account_no, a.location_code AS position_source_code,
       CAST(0 AS BIGINT) AS security_id, 'CASH' AS asset_class_code, 'CASH' AS symbol,
       CAST(max(coalesce(a.cash_balance, 0) + coalesce(a.margin_balance, 0)) AS DECIMAL(38, 4)) AS quantity,
       CAST(max(coalesce(a.cash_balance, 0) + coalesce(a.margin_balance, 0)) AS DECIMAL(38, 4)) AS market_value,
       max(CASE WHEN x.as_of_date < TIMESTAMP '2026-06-30' THEN x.as_of_date ELSE TIMESTAMP '2026-06-30' END) AS end_price_date
FROM (SELECT DISTINCT * FROM accounts WHERE location_code IN (1048576, 2097152, 4194304)) a
JOIN dated x ON x.account_id = a.account_id AND x.location_code = a.location_code
GROUP BY a.account_id, a.location_code
