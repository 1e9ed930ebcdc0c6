-- Holdings (latest row per position) whose owner pairs match no account or whose security has no version.
WITH h AS (
    SELECT * FROM holdings
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST) = 1
), pairs AS (
    SELECT DISTINCT account_id, location_code FROM accounts WHERE location_code IS NOT NULL
), flagged AS (
    SELECT position_id,
           NOT EXISTS (SELECT 1 FROM pairs p
                       WHERE (p.account_id = h.account_id AND p.location_code = h.location_code)
                          OR (p.account_id = h.sponsor_account_id AND p.location_code = h.sponsor_location_code)) AS no_account,
           NOT EXISTS (SELECT 1 FROM security_versions v WHERE v.security_id = h.security_id) AS no_security
    FROM h
)
SELECT * FROM flagged WHERE no_account OR no_security
