-- Position ids delivered more than once, with copies, distinct whole-row variants and load-time range.
WITH variants AS (
    SELECT position_id, count(*) AS variants FROM (SELECT DISTINCT * FROM holdings) GROUP BY position_id
)
SELECT h.position_id, count(*) AS copies, any_value(v.variants) AS variants,
       min(h.loaded_at) AS first_loaded_at, max(h.loaded_at) AS last_loaded_at
FROM holdings h JOIN variants v USING (position_id)
GROUP BY h.position_id
HAVING count(*) > 1
