WITH steps AS (
    SELECT regexp_extract(statement_id, '_(NO_IDX|BTREE|BITMAP)$') AS ending,
           left(statement_id, length(statement_id) - length(ending)) AS subject,
           CASE WHEN plan_id = max(plan_id) OVER (PARTITION BY statement_id)
                 AND parent_id IS NULL
                 AND starts_with(upper(operation), 'SELECT STATEMENT')
                THEN coalesce(cost, 0)
           END AS root_cost
    FROM run_log
),
listed AS (
    SELECT * FROM steps WHERE ending <> ''
    UNION ALL BY NAME
    SELECT unnest(['Q1', 'Q2', 'Q3']) AS subject
)
SELECT subject,
       max(root_cost) FILTER (ending = '_NO_IDX') AS no_index_cost,
       max(root_cost) FILTER (ending = '_BTREE') AS btree_cost,
       max(root_cost) FILTER (ending = '_BITMAP') AS bitmap_cost
FROM listed
GROUP BY subject
