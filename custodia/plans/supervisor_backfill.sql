-- Each task's supervisor: its own when set, else the manager of its representative (one level).
-- backfilled: the task had no supervisor of its own and one was filled in from the manager.
WITH t AS (
    SELECT * FROM review_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
)
SELECT t.task_id,
       CASE WHEN t.supervisor_rep_id IS NOT NULL AND trim(t.supervisor_rep_id) <> '' THEN t.supervisor_rep_id
            ELSE r.manager_id END AS supervisor_rep_id,
       NOT (t.supervisor_rep_id IS NOT NULL AND trim(t.supervisor_rep_id) <> '') AND r.manager_id IS NOT NULL AS backfilled
FROM t LEFT JOIN reps r ON r.rep_id = t.rep_id
