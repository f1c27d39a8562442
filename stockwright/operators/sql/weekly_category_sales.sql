WITH
-- include: _sales
, order_values AS (SELECT order_id, coalesce(sum(net), 0) AS order_value FROM net_lines GROUP BY order_id)
SELECT category_name, sales_year, sales_week,
       sum(quantity)::BIGINT AS quantity_sold, sum(order_value) AS revenue, sum(net) AS line_revenue
FROM sales JOIN order_values USING (order_id) JOIN categories ON categories.id = category_id
GROUP BY ALL
