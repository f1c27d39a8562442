WITH
-- include: _valued_orders
, waiting AS (
    SELECT o.*, (SELECT count(*) FROM order_details l JOIN products p ON p.id = l.product_id
                 WHERE l.order_id = o.id AND p.current_stock < l.quantity) AS short_lines
    FROM valued_orders o WHERE shipment_id IS NULL
)
SELECT id AS order_id, (DATE '2025-12-31' - order_date)::INT AS age_days, order_value, short_lines,
       CASE WHEN id NOT IN (SELECT order_id FROM order_details) THEN 'empty'
            WHEN customer_id NOT IN (SELECT customer_id FROM addresses) THEN 'no_address'
            WHEN short_lines > 0 THEN 'short_of_stock'
            ELSE 'ready' END AS status
FROM waiting
