-- Each sponsor transaction and account location: 2 transfer source, 1 destination, 6 excluded, else 0.
WITH acc AS (
    SELECT DISTINCT upper(rtrim(sponsor_code)) AS code, upper(rtrim(sponsor_account_no)) AS account_no, location_code
    FROM accounts WHERE location_code NOT IN (1, 2)
), nums AS (
    SELECT DISTINCT upper(rtrim(sponsor_account_no)) AS account_no FROM accounts
    WHERE location_code NOT IN (1, 2) AND sponsor_account_no IS NOT NULL
), links AS (
    SELECT DISTINCT * FROM transfer_links WHERE upper(rtrim(kind)) = 'LINK'
), out_groups AS (
    SELECT upper(rtrim(src_txn_key)) AS k, src_location_code AS l, min(dest_txn_key) AS dest_key,
           CAST(min(CAST(dest_location_code AS VARCHAR)) AS INTEGER) AS dest_loc
    FROM links WHERE upper(rtrim(src_account_no)) IN (SELECT account_no FROM nums) GROUP BY 1, 2
), in_groups AS (
    SELECT upper(rtrim(dest_txn_key)) AS k, dest_location_code AS l, min(src_txn_key) AS src_key,
           CAST(min(CAST(src_location_code AS VARCHAR)) AS INTEGER) AS src_loc
    FROM links WHERE upper(rtrim(dest_account_no)) IN (SELECT account_no FROM nums) GROUP BY 1, 2
), tx AS (
    SELECT DISTINCT CAST(s.txn_id AS VARCHAR) AS txn_key, a.location_code
    FROM sponsor_txns s
    JOIN acc a ON upper(rtrim(s.sponsor_code)) = a.code AND upper(rtrim(s.sponsor_account_no)) = a.account_no
), excluded AS (
    SELECT DISTINCT upper(rtrim(src_txn_key)) AS k, src_location_code AS l FROM transfer_links
    WHERE upper(rtrim(kind)) = 'EXCLUSION'
)
SELECT tx.txn_key, tx.location_code,
       CASE WHEN o.k IS NOT NULL THEN 2 WHEN i.k IS NOT NULL THEN 1 WHEN e.k IS NOT NULL THEN 6 ELSE 0 END AS classification
FROM tx
LEFT JOIN out_groups o ON o.k = tx.txn_key AND o.l = tx.location_code
LEFT JOIN in_groups i ON i.k = tx.txn_key AND i.l = tx.location_code
LEFT JOIN excluded e ON e.k = tx.txn_key AND e.l = tx.location_code
