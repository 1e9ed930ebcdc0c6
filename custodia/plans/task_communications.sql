-- Per task: number of communications and the latest one's id and status.
WITH a AS (SELECT DISTINCT * FROM task_activity WHERE kind = 'communication'),
latest AS (
    SELECT task_id, activity_id, status FROM a
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY occurred_at DESC NULLS LAST, activity_id DESC) = 1
), n AS (SELECT task_id, count(DISTINCT activity_id) AS c FROM a GROUP BY task_id)
SELECT l.task_id, CAST(n.c AS INTEGER) AS com_count, l.activity_id AS communication_id, l.status AS com_status
FROM latest l JOIN n USING (task_id)
