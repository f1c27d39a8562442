WITH asked AS (
    SELECT DISTINCT seq, statement_id, category_id,
           coalesce(category_id IN (SELECT id FROM categories), false) AS known,
           coalesce(category_id IN (SELECT category_id FROM products), false) AS has_products
    FROM requests WHERE action_name = 'delete' AND object_name = 'categories'
), grouped AS (
    SELECT *, bool_or(known AND has_products) OVER (PARTITION BY statement_id) AS blocked FROM asked
)
SELECT seq, category_id,
       CASE WHEN known AND has_products THEN 'in_use'
            WHEN blocked THEN 'rolled_back'
            WHEN known AND seq = min(seq) OVER (PARTITION BY category_id, blocked) THEN 'deleted'
            ELSE 'absent' END AS outcome
FROM grouped
