-- One price per security and date: the greatest, its least source, and whether prices conflict.
WITH p AS (SELECT DISTINCT * FROM security_prices WHERE price IS NOT NULL),
g AS (
    SELECT security_id, price_date, max(price) AS price, count(DISTINCT price) AS distinct_prices
    FROM p GROUP BY security_id, price_date
)
SELECT g.security_id, g.price_date, g.price,
       (SELECT min(p.price_source) FROM p
        WHERE p.security_id = g.security_id AND p.price_date = g.price_date AND p.price = g.price) AS price_source,
       g.distinct_prices, g.distinct_prices >= 2 AS conflict
FROM g
