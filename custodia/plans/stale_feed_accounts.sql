-- External accounts whose feed date is missing or more than 5 days before 2026-06-30.
WITH sponsor AS (
    SELECT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_type)) AS type, max(as_of_date) AS d
    FROM feed_dates WHERE upper(rtrim(feed)) = 'SPONSOR' AND as_of_date IS NOT NULL GROUP BY 1, 2
), fund AS (
    SELECT max(as_of_date) AS d FROM feed_dates WHERE upper(rtrim(feed)) = 'NETWORKED_FUND'
), a AS (
    SELECT account_id, location_code, max(as_of_date) AS own, max(sponsor_code) AS code, max(sponsor_type) AS type
    FROM accounts GROUP BY account_id, location_code
), dated AS (
    SELECT a.account_id, a.location_code, a.code AS sponsor_code,
           CASE WHEN a.location_code = 128 THEN (SELECT d FROM fund) ELSE coalesce(s.d, a.own) END AS as_of_date
    FROM a LEFT JOIN sponsor s ON s.code = upper(rtrim(a.code)) AND s.type = upper(rtrim(a.type))
)
SELECT account_id, location_code, sponsor_code, as_of_date,
       CAST(floor(epoch(TIMESTAMP '2026-06-30' - as_of_date) / 86400) AS INTEGER) AS days_stale
FROM dated
WHERE location_code IS NOT NULL AND location_code NOT IN (1, 2)
  AND (as_of_date IS NULL OR as_of_date < TIMESTAMP '2026-06-30' - INTERVAL 5 DAY)
