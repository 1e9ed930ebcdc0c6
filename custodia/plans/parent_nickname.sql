-- Nickname of each external account's parent house account.
WITH ext AS (
    SELECT account_id, location_code, max(parent_account_id) AS parent_account_id
    FROM (SELECT DISTINCT * FROM accounts WHERE location_code NOT IN (1, 2)) GROUP BY account_id, location_code
), nick AS (
    SELECT account_id, max(nickname) AS nickname FROM accounts WHERE location_code IN (1, 2) GROUP BY account_id
)
SELECT e.account_id, e.location_code, e.parent_account_id,
       CASE WHEN e.parent_account_id <> 0 THEN n.nickname END AS parent_nickname
FROM ext e LEFT JOIN nick n ON n.account_id = e.parent_account_id
