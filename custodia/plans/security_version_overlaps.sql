-- Pairs of distinct version rows of one security whose inclusive intervals intersect.
WITH v AS (
    SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM security_versions)
), r AS (
    SELECT rid, security_id, security_source_code, start_date, end_date,
           coalesce(start_date, TIMESTAMP '1900-01-01') AS s, coalesce(end_date, TIMESTAMP '2099-12-31') AS e
    FROM v
)
SELECT a.security_id, a.security_source_code,
       a.start_date AS first_start, a.end_date AS first_end, b.start_date AS second_start, b.end_date AS second_end,
       CAST(date_diff('day', CAST(greatest(a.s, b.s) AS DATE), CAST(least(a.e, b.e) AS DATE)) + 1 AS INTEGER) AS overlap_days
FROM r a JOIN r b
  ON a.security_id = b.security_id AND a.security_source_code = b.security_source_code AND a.rid <> b.rid
WHERE a.s <= a.e AND b.s <= b.e AND a.s <= b.e AND b.s <= a.e
  AND (a.s < b.s OR (a.s = b.s AND a.e < b.e) OR (a.s = b.s AND a.e = b.e AND a.rid < b.rid))
