WITH
-- include: _sales
, in_periods AS (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), sales_year || '-Q' || sales_quarter, sales_year::TEXT, 'all'])
              AS sales_period
    FROM sales WHERE category_id IN (SELECT id FROM categories)
)
SELECT category_id, sales_period,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_revenue
FROM in_periods GROUP BY ALL
