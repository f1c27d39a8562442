recently_sold AS (
    SELECT p.id,
           (SELECT coalesce(sum(l.quantity), 0)::BIGINT
            FROM order_details l JOIN customer_orders o ON o.id = l.order_id
            WHERE l.product_id = p.id
              AND o.order_date::TIMESTAMP >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 30 DAY) AS units_sold
    FROM products p
)
