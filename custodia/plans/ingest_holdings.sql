-- Latest row per position among rows with an owner pair and only known locations.
WITH good AS (
    SELECT * FROM holdings
    WHERE ((account_id IS NOT NULL AND location_code IS NOT NULL)
           OR (sponsor_account_id IS NOT NULL AND sponsor_location_code IS NOT NULL))
      AND (location_code IS NULL OR location_code IN (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 65536, 131072, 1048576, 2097152, 4194304))
      AND (sponsor_location_code IS NULL OR sponsor_location_code IN (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 65536, 131072, 1048576, 2097152, 4194304))
)
SELECT position_id, coalesce(account_id, sponsor_account_id) AS owner_account_id, location_code, security_id,
       quantity, market_value, loaded_at
FROM good
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST) = 1
