-- Grouped holdings of direct accounts joined to every security version valid on 2026-06-30.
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
), acc AS (
    SELECT DISTINCT * FROM accounts WHERE location_code IN (4, 8, 16, 32, 64, 2048, 4096, 8192, 65536, 1048576, 2097152, 4194304)
), h AS (
    SELECT DISTINCT * FROM holdings WHERE quantity > 0 OR (quantity < 0 AND location_code = 16)
), v AS (
    SELECT DISTINCT * FROM security_versions
    WHERE coalesce(start_date, TIMESTAMP '1900-01-01') <= TIMESTAMP '2026-06-30'
      AND TIMESTAMP '2026-06-30' <= coalesce(end_date, TIMESTAMP '2099-12-31')
)
SELECT a.account_id, max(a.location_code) AS location_code, max(a.sponsor_account_no) AS account_no,
       h.position_source_code, max(v.security_id) AS security_id, v.security_source_code,
       CAST(sum(h.quantity) AS DECIMAL(38, 6)) AS quantity, CAST(sum(h.market_value) AS DECIMAL(38, 4)) AS market_value,
       max(CASE WHEN x.as_of_date < TIMESTAMP '2026-06-30' THEN x.as_of_date ELSE TIMESTAMP '2026-06-30' END) AS end_price_date
FROM acc a
JOIN h ON h.account_id = a.account_id AND h.location_code = a.location_code
LEFT JOIN v ON v.security_id = h.security_id AND v.security_source_code = h.security_source_code
JOIN dated x ON x.account_id = a.account_id AND x.location_code = a.location_code
GROUP BY a.account_id, h.position_source_code, h.security_id, v.security_source_code
