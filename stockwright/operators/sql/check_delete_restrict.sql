WITH asked AS (
    SELECT DISTINCT seq, object_name,
           CASE object_name WHEN 'customers' THEN customer_id WHEN 'products' THEN product_id
                            WHEN 'components' THEN component_id ELSE order_id END AS target_id
    FROM requests
    WHERE action_name = 'delete' AND object_name IN ('customers', 'products', 'components', 'customer_orders')
), targets(object_name, target_id, children) AS (
    SELECT 'customers', t.id, (SELECT count(*) FROM addresses WHERE customer_id = t.id)
                            + (SELECT count(*) FROM customer_orders WHERE customer_id = t.id)
                            + (SELECT count(*) FROM reviews WHERE customer_id = t.id) FROM customers t
    UNION ALL
    SELECT 'products', t.id, (SELECT count(*) FROM product_elements WHERE product_id = t.id)
                           + (SELECT count(*) FROM order_details WHERE product_id = t.id)
                           + (SELECT count(*) FROM reviews WHERE product_id = t.id)
                           + (SELECT count(*) FROM company_orders WHERE product_id = t.id) FROM products t
    UNION ALL
    SELECT 'components', t.id, (SELECT count(*) FROM product_elements WHERE component_id = t.id) FROM components t
    UNION ALL
    SELECT 'customer_orders', t.id, (SELECT count(*) FROM order_details WHERE order_id = t.id)
                                  + (shipment_id IS NOT NULL)::INT FROM customer_orders t
)
SELECT seq, object_name, target_id,
       CASE WHEN children IS NULL THEN 'absent' WHEN children > 0 THEN 'in_use' ELSE 'deletable' END AS verdict,
       coalesce(children, 0) AS child_rows
FROM asked LEFT JOIN targets USING (object_name, target_id)
