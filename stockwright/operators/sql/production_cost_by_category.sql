WITH
-- include: _priced
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, category_name,
       sum(quantity)::BIGINT AS produced_quantity, sum(quantity * production_cost) AS total_production_cost
FROM company_orders JOIN priced ON priced.id = product_id JOIN categories ON categories.id = category_id
GROUP BY ALL ORDER BY order_year DESC, order_month DESC
