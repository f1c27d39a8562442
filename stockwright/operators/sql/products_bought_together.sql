WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_details
          WHERE order_id IN (SELECT id FROM customer_orders) AND product_id IN (SELECT id FROM products))
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS companion_rank,
       b.product_id AS companion_id, count(*) AS shared_orders, count(*) / a.own_orders AS confidence
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.own_orders, b.product_id HAVING count(*) >= 2
QUALIFY companion_rank <= 5
