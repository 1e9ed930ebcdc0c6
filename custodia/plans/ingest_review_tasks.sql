-- Latest version of each task of a known tenant, with its number of distinct versions.
WITH latest AS (
    SELECT * FROM review_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
), versions AS (
    SELECT task_id, count(*) AS versions FROM (SELECT DISTINCT * FROM review_tasks) GROUP BY task_id
)
SELECT l.task_id, l.tenant_id, l.status, l.updated_at, l.completion_date IS NULL AS is_open, v.versions
FROM latest l JOIN versions v USING (task_id)
WHERE l.tenant_id IN (1, 3)
