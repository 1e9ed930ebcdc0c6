-- Stated account value against the holdings (own or sponsor pair) and cash of each account pair.
WITH h AS (
    SELECT * FROM holdings
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST) = 1
), acc AS (
    SELECT account_id, location_code, max(total_account_value) AS total_account_value,
           max(coalesce(cash_balance, 0) + coalesce(margin_balance, 0)) AS cash
    FROM (SELECT DISTINCT * FROM accounts) WHERE location_code IS NOT NULL GROUP BY account_id, location_code
), held AS (
    SELECT a.account_id, a.location_code, sum(h.market_value) AS hv
    FROM acc a JOIN h
      ON (h.account_id = a.account_id AND h.location_code = a.location_code)
      OR (h.sponsor_account_id = a.account_id AND h.sponsor_location_code = a.location_code)
    GROUP BY a.account_id, a.location_code
)
SELECT account_id, location_code, total_account_value, coalesce(hv, 0) AS holdings_value, cash,
       total_account_value - coalesce(hv, 0) - cash AS difference
FROM acc LEFT JOIN held USING (account_id, location_code)
