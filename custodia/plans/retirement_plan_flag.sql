-- House account pairs registered as retirement plans through a 'RET PLAN' = 'Y' attribute.
SELECT account_id, location_code,
       coalesce(bool_or(list_bool_or(list_transform(attributes, lambda e: e.name = 'RET PLAN' AND e.value = 'Y'))), false)
           AS is_retirement_plan_account
FROM (SELECT DISTINCT * FROM accounts WHERE location_code IN (1, 2))
GROUP BY account_id, location_code
