WITH
-- include: _valued_orders
SELECT customer_id, email, max(order_date) AS last_order_date,
       (DATE '2025-12-31' - max(order_date))::INT AS days_since_last_order,
       count(*) AS order_count, sum(order_value) AS total_spent
FROM valued_orders JOIN customers ON customers.id = customer_id
GROUP BY customer_id, email HAVING days_since_last_order > 90
