SELECT 'customer_orders' AS table_name, 'id' AS bucketed_by, count(*) AS row_count,
       count(DISTINCT date_trunc('month', order_date)) AS months
FROM customer_orders
UNION ALL
SELECT 'company_orders', 'product_id', count(*), count(DISTINCT date_trunc('month', order_date)) FROM company_orders
UNION ALL SELECT 'categories', 'id', count(*), NULL FROM categories
UNION ALL SELECT 'components', 'id', count(*), NULL FROM components
UNION ALL SELECT 'products', 'id', count(*), NULL FROM products
UNION ALL SELECT 'product_elements', 'product_id', count(*), NULL FROM product_elements
UNION ALL SELECT 'customers', 'id', count(*), NULL FROM customers
UNION ALL SELECT 'addresses', 'id', count(*), NULL FROM addresses
UNION ALL SELECT 'order_details', 'order_id', count(*), NULL FROM order_details
UNION ALL SELECT 'reviews', 'product_id', count(*), NULL FROM reviews
