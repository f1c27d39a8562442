WITH pointers(table_name, column_name, row_id, missing_id) AS (
    SELECT 'products', 'category_id', id, category_id FROM products
    UNION ALL SELECT 'product_elements', 'component_id', id, component_id FROM product_elements
    UNION ALL SELECT 'product_elements', 'product_id', id, product_id FROM product_elements
    UNION ALL SELECT 'addresses', 'customer_id', id, customer_id FROM addresses
    UNION ALL SELECT 'customer_orders', 'customer_id', id, customer_id FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'address_id', id, address_id FROM customer_orders
    UNION ALL SELECT 'order_details', 'product_id', id, product_id FROM order_details
    UNION ALL SELECT 'order_details', 'order_id', id, order_id FROM order_details
    UNION ALL SELECT 'reviews', 'product_id', id, product_id FROM reviews
    UNION ALL SELECT 'reviews', 'customer_id', id, customer_id FROM reviews
    UNION ALL SELECT 'company_orders', 'product_id', id, product_id FROM company_orders
), targets(column_name, missing_id) AS (
    SELECT 'category_id', id FROM categories
    UNION ALL SELECT 'component_id', id FROM components
    UNION ALL SELECT 'product_id', id FROM products
    UNION ALL SELECT 'customer_id', id FROM customers
    UNION ALL SELECT 'address_id', id FROM addresses
    UNION ALL SELECT 'order_id', id FROM customer_orders
)
SELECT * FROM pointers ANTI JOIN targets USING (column_name, missing_id) WHERE missing_id IS NOT NULL
