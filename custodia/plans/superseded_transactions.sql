-- Sponsor transactions hidden by a correction of the matching source and synthetic flag.
WITH s AS (SELECT DISTINCT txn_id, synthetic FROM sponsor_txns),
k AS (SELECT DISTINCT * FROM txn_corrections)
SELECT s.txn_id, s.synthetic, count(*) AS corrections
FROM s JOIN k ON upper(rtrim(k.txn_key)) = CAST(s.txn_id AS VARCHAR)
 AND ((NOT s.synthetic AND upper(rtrim(k.data_source)) = 'AI' AND upper(rtrim(k.synthetic)) = 'N')
   OR (s.synthetic AND upper(rtrim(k.data_source)) = 'AI SYNTHETIC' AND upper(rtrim(k.synthetic)) = 'Y'))
GROUP BY s.txn_id, s.synthetic
