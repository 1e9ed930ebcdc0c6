-- Latest row per activity among rows with a time, a known kind and a known task, with text length.
WITH good AS (
    SELECT * FROM task_activity
    WHERE occurred_at IS NOT NULL
      AND kind IN ('note', 'communication', 'approval', 'risk', 'coa_reason')
      AND task_id IN (SELECT task_id FROM review_tasks)
)
SELECT activity_id, task_id, kind, occurred_at, status, actor, text, CAST(length(text) AS INTEGER) AS text_chars
FROM good
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY occurred_at DESC, text DESC NULLS LAST) = 1
