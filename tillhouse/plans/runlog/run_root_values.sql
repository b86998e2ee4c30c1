SELECT statement_id, cost AS root_cost
FROM run_log
WHERE statement_id IS NOT NULL AND parent_id IS NULL AND operation = 'SELECT STATEMENT'
ORDER BY statement_id
