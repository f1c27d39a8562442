WITH paths(table_name, column_name, sizes) AS (
    SELECT 'customer_orders', 'customer_id', ARRAY(SELECT count(*) FROM customer_orders GROUP BY customer_id)
    UNION ALL
    SELECT 'customer_orders', 'order_date', ARRAY(SELECT count(*) FROM customer_orders GROUP BY order_date)
    UNION ALL
    SELECT 'order_details', 'product_id', ARRAY(SELECT count(*) FROM order_details GROUP BY product_id)
    UNION ALL
    SELECT 'order_details', 'order_id', ARRAY(SELECT count(*) FROM order_details GROUP BY order_id)
    UNION ALL
    SELECT 'product_elements', 'component_id', ARRAY(SELECT count(*) FROM product_elements GROUP BY component_id)
    UNION ALL
    SELECT 'product_elements', 'product_id', ARRAY(SELECT count(*) FROM product_elements GROUP BY product_id)
    UNION ALL
    SELECT 'company_orders', 'order_date', ARRAY(SELECT count(*) FROM company_orders GROUP BY order_date)
    UNION ALL
    SELECT 'products', 'category_id', ARRAY(SELECT count(*) FROM products GROUP BY category_id)
)
SELECT table_name, column_name, coalesce(list_sum(sizes), 0)::BIGINT AS row_count, len(sizes) AS distinct_values,
       coalesce(list_max(sizes), 0) AS largest_group
FROM paths
