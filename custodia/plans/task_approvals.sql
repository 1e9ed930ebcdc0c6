-- Latest approval decision and reviewer of each completed task; 'Reviewed' when it has none.
WITH t AS (
    SELECT * FROM review_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
), a AS (
    SELECT task_id, status, actor_name FROM (SELECT DISTINCT * FROM task_activity WHERE kind = 'approval')
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY occurred_at DESC NULLS LAST, activity_id DESC) = 1
)
SELECT t.task_id, CASE WHEN a.task_id IS NULL THEN 'Reviewed' ELSE a.status END AS approval_status,
       a.actor_name AS reviewer_name
FROM t LEFT JOIN a USING (task_id)
WHERE t.completion_date IS NOT NULL
