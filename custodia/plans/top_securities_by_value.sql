-- The hundred securities with the largest total market value, ranked 1..100 (ties by smaller id).
WITH h AS (
    SELECT * FROM holdings
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST) = 1
), per AS (
    SELECT security_id, sum(market_value) AS total_market_value,
           count(DISTINCT coalesce(account_id, sponsor_account_id)) AS holders
    FROM h GROUP BY security_id HAVING sum(market_value) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_market_value DESC, security_id) AS INTEGER) AS value_rank,
       security_id, total_market_value, holders
FROM per ORDER BY total_market_value DESC, security_id LIMIT 100
