SELECT o.id AS order_id, coalesce(bool_and(l.quantity <= p.current_stock), true) AS shippable
FROM customer_orders o
LEFT JOIN order_details l ON l.order_id = o.id
LEFT JOIN products p ON p.id = l.product_id
GROUP BY o.id
