WITH RECURSIVE steps AS (
    SELECT plan_id, step_id, min(parent_id) AS parent_id
    FROM run_log
    WHERE plan_id IS NOT NULL AND step_id IS NOT NULL
    GROUP BY ALL
),
paths(plan_id, step_id, path) AS (
    SELECT plan_id, step_id, [step_id] FROM steps WHERE parent_id IS NULL
    UNION ALL
    SELECT steps.plan_id, steps.step_id, list_append(path, steps.step_id)
    FROM paths
    JOIN steps ON steps.plan_id = paths.plan_id AND steps.parent_id = paths.step_id
),
subtrees AS (
    SELECT plan_id, step_id, count(*) - 1 AS descendants
    FROM (SELECT plan_id, unnest(path) AS step_id FROM paths)
    GROUP BY ALL
)
SELECT plan_id, step_id, path[1] AS root_step_id, (len(path) - 1)::INTEGER AS depth, descendants
FROM steps
LEFT JOIN paths USING (plan_id, step_id)
LEFT JOIN subtrees USING (plan_id, step_id)
