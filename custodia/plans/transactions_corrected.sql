-- Ledger corrections of in-scope accounts inside [2005-07-01, account as-of date], flows negated.
WITH sponsor AS (
    SELECT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_type)) AS type, max(as_of_date) AS d
    FROM feed_dates WHERE upper(rtrim(feed)) = 'SPONSOR' AND as_of_date IS NOT NULL GROUP BY 1, 2
), scope AS (
    SELECT a.account_id, a.location_code, upper(rtrim(a.sponsor_code)) AS code,
           upper(rtrim(a.sponsor_account_no)) AS account_no, coalesce(s.d, a.as_of_date) AS as_of
    FROM (SELECT DISTINCT * FROM accounts) a
    LEFT JOIN sponsor s ON s.code = upper(rtrim(a.sponsor_code)) AND s.type = upper(rtrim(a.sponsor_type))
    WHERE a.location_code NOT IN (1, 2)
)
SELECT sc.account_id, sc.location_code, c.txn_key, c.data_source, c.activity_date AS activity_as_of_date,
       coalesce(c.security_id, -1) AS security_id, c.quantity, coalesce(c.amount, 0) AS amount,
       CAST(-c.ext_flow_amt AS DECIMAL(19, 4)) AS ext_flow_amt, CAST(-c.int_flow_amt AS DECIMAL(19, 4)) AS int_flow_amt
FROM (SELECT DISTINCT * FROM txn_corrections
      WHERE upper(rtrim(data_source)) IN ('AI', 'AI SYNTHETIC', 'AI FLOWFIXED')) c
JOIN scope sc ON upper(rtrim(c.sponsor_code)) = sc.code AND upper(rtrim(c.sponsor_account_no)) = sc.account_no
WHERE TIMESTAMP '2005-07-01' <= c.activity_date AND c.activity_date <= sc.as_of
