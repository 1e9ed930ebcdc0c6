-- Sponsor transaction codes the dictionary does not define, with transaction and account counts.
WITH defined AS (
    SELECT DISTINCT upper(rtrim(code)) AS code FROM txn_codes WHERE upper(rtrim(code_type)) = 'TXN'
), s AS (
    SELECT DISTINCT txn_id, upper(rtrim(txn_code)) AS code,
           upper(rtrim(sponsor_code)) AS sponsor, upper(rtrim(sponsor_account_no)) AS account_no
    FROM sponsor_txns
)
SELECT code, count(DISTINCT txn_id) AS txns, count(DISTINCT (sponsor, account_no)) AS accounts
FROM s WHERE code IS NULL OR code NOT IN (SELECT code FROM defined)
GROUP BY code
