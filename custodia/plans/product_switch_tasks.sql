-- Open product-switch tasks of tenant 1 at their latest version, typed 83.
WITH t AS (
    SELECT * FROM review_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
)
SELECT task_id, source, 83 AS task_type_id, account_number, rep_id
FROM t WHERE tenant_id = 1 AND source IN ('switch', 'customer_switch') AND completion_date IS NULL
