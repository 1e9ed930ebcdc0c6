-- Current account row per pair among rows at known locations, with class and missing-parent flag.
WITH good AS (
    SELECT DISTINCT * FROM accounts WHERE location_code IN (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 65536, 131072, 1048576, 2097152, 4194304)
), cur AS (
    SELECT * FROM good
    QUALIFY row_number() OVER (PARTITION BY account_id, location_code
                               ORDER BY updated_at DESC NULLS LAST, as_of_date DESC NULLS LAST) = 1
)
SELECT account_id, location_code,
       CASE WHEN location_code IN (1, 2) THEN 'house'
            WHEN location_code IN (128, 256, 512, 1024, 131072) THEN 'networked' ELSE 'direct' END AS location_class,
       as_of_date,
       CASE WHEN parent_account_id <> 0 THEN parent_account_id END AS parent_id,
       coalesce(parent_account_id <> 0 AND parent_account_id NOT IN (SELECT account_id FROM good), false) AS parent_missing,
       is_closed, updated_at
FROM cur
