SELECT statement_id, plan_id, step_id, parent_id, operation, cost
FROM run_log
WHERE statement_id IS NOT NULL
QUALIFY plan_id = max(plan_id) OVER (PARTITION BY statement_id)
