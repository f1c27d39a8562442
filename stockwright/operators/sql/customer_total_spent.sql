WITH
-- include: _valued_orders
SELECT c.id AS customer_id, coalesce(sum(order_value), 0) AS total_spent
FROM customers c LEFT JOIN valued_orders o ON o.customer_id = c.id GROUP BY c.id
