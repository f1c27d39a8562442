WITH
-- include: _sales
SELECT sales_year, sales_month, product_name, sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_revenue
FROM sales GROUP BY ALL
