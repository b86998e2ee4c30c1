WITH runs AS (
    SELECT statement_id, plan_id, max(cost) FILTER (
        parent_id IS NULL AND starts_with(upper(operation), 'SELECT STATEMENT')
    ) AS cost
    FROM run_log
    WHERE statement_id IS NOT NULL AND plan_id IS NOT NULL
    GROUP BY statement_id, plan_id
)
SELECT statement_id, plan_id, cost,
       lead(plan_id) OVER newest_first AS previous_plan_id,
       lead(cost) OVER newest_first AS previous_cost,
       cost / nullif(previous_cost, 0) AS cost_ratio
FROM runs
WINDOW newest_first AS (PARTITION BY statement_id ORDER BY plan_id DESC)
QUALIFY row_number() OVER newest_first = 1 AND cost <> previous_cost
