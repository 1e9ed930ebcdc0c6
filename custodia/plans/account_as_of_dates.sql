-- Feed freshness per account pair: sponsor feed date, else the account's own latest date; 128 takes the fund feed.
WITH sponsor AS (
    SELECT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_type)) AS type, max(as_of_date) AS d
    FROM feed_dates WHERE upper(rtrim(feed)) = 'SPONSOR' AND as_of_date IS NOT NULL GROUP BY 1, 2
), fund AS (
    SELECT max(as_of_date) AS d FROM feed_dates WHERE upper(rtrim(feed)) = 'NETWORKED_FUND'
), a AS (
    SELECT account_id, location_code, max(as_of_date) AS own, max(sponsor_code) AS code, max(sponsor_type) AS type
    FROM accounts GROUP BY account_id, location_code
)
SELECT a.account_id, a.location_code,
       CASE WHEN a.location_code = 128 THEN (SELECT d FROM fund) ELSE coalesce(s.d, a.own) END AS as_of_date
FROM a LEFT JOIN sponsor s ON s.code = upper(rtrim(a.code)) AND s.type = upper(rtrim(a.type))
