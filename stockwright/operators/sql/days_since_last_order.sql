SELECT c.id AS customer_id, (DATE '2025-12-31' - max(order_date))::INT AS days_since_last_order
FROM customers c LEFT JOIN customer_orders o ON o.customer_id = c.id GROUP BY c.id
