-- Latest version of each review task of tenant 1.
WITH t AS (
    SELECT * FROM review_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
)
SELECT task_id, tenant_id, task_type_id, task_type_description, status_id, status,
       completion_date IS NULL AS is_open, updated_at
FROM t WHERE source = 'review' AND tenant_id = 1
