-- Grouped holdings of house accounts; versions at the latest SECURITY feed date and at 2026-06-30 both join.
WITH current_date_ AS (
    SELECT max(as_of_date) AS d FROM feed_dates WHERE upper(rtrim(feed)) = 'SECURITY'
), acc AS (
    SELECT DISTINCT * FROM accounts WHERE location_code IN (1, 2)
), h AS (
    SELECT DISTINCT * FROM holdings WHERE position_source_code IN (1, 2, 16)
), cur AS (
    SELECT DISTINCT * FROM security_versions
    WHERE coalesce(start_date, TIMESTAMP '1900-01-01') <= (SELECT d FROM current_date_)
      AND (SELECT d FROM current_date_) <= coalesce(end_date, TIMESTAMP '2099-12-31')
), pit AS (
    SELECT DISTINCT * FROM security_versions
    WHERE coalesce(start_date, TIMESTAMP '1900-01-01') <= TIMESTAMP '2026-06-30'
      AND TIMESTAMP '2026-06-30' <= coalesce(end_date, TIMESTAMP '2099-12-31')
)
SELECT a.account_id, max(a.location_code) AS location_code, max(a.house_account_no) AS account_no,
       h.position_source_code, h.security_id AS holding_security_id,
       coalesce(max(cur.security_id_as_of), 0) AS security_id, h.security_source_code,
       CAST(sum(h.quantity) AS DECIMAL(38, 6)) AS quantity, CAST(sum(h.market_value) AS DECIMAL(38, 4)) AS market_value,
       TIMESTAMP '2026-06-30' AS end_price_date
FROM acc a
JOIN h ON h.account_id = a.account_id AND h.location_code = a.location_code
LEFT JOIN cur ON cur.security_id = h.security_id AND cur.security_source_code = h.security_source_code
LEFT JOIN pit ON pit.security_id = h.security_id AND pit.security_source_code = h.security_source_code
GROUP BY a.account_id, h.security_id, h.security_source_code, h.position_source_code
