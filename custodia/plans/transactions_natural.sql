-- Natural sponsor rows with a dictionary code, not superseded, inside [2005-07-01, account as-of date].
WITH sponsor AS (
    SELECT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_type)) AS type, max(as_of_date) AS d
    FROM feed_dates WHERE upper(rtrim(feed)) = 'SPONSOR' AND as_of_date IS NOT NULL GROUP BY 1, 2
), scope AS (
    SELECT a.account_id, a.location_code, upper(rtrim(a.sponsor_code)) AS code,
           upper(rtrim(a.sponsor_account_no)) AS account_no, coalesce(s.d, a.as_of_date) AS as_of
    FROM (SELECT DISTINCT * FROM accounts) a
    LEFT JOIN sponsor s ON s.code = upper(rtrim(a.sponsor_code)) AND s.type = upper(rtrim(a.sponsor_type))
    WHERE a.location_code NOT IN (1, 2)
), s AS (
    SELECT DISTINCT * FROM sponsor_txns WHERE NOT synthetic
)
SELECT sc.account_id, sc.location_code, CAST(s.txn_id AS VARCHAR) AS txn_key, 'AI' AS data_source,
       coalesce(s.trade_date, s.as_of_date) AS activity_as_of_date, s.quantity,
       coalesce(s.amount, 0) AS amount, 0 AS synthetic_open_close_flag
FROM s JOIN scope sc ON upper(rtrim(s.sponsor_code)) = sc.code AND upper(rtrim(s.sponsor_account_no)) = sc.account_no
WHERE EXISTS (SELECT 1 FROM txn_codes c WHERE upper(rtrim(c.code_type)) = 'TXN' AND upper(rtrim(c.code)) = upper(rtrim(s.txn_code)))
  AND NOT EXISTS (SELECT 1 FROM txn_corrections k
                  WHERE upper(rtrim(k.txn_key)) = CAST(s.txn_id AS VARCHAR)
                    AND upper(rtrim(k.data_source)) = 'AI' AND upper(rtrim(k.synthetic)) = 'N')
  AND TIMESTAMP '2005-07-01' <= coalesce(s.trade_date, s.as_of_date)
  AND coalesce(s.trade_date, s.as_of_date) <= sc.as_of
