WITH
-- include: _priced
,
-- include: _pending
,
-- include: _stars
,
lines AS (
    SELECT l.*, l.quantity * l.unit_price * (1 - l.discount / 100) AS net, customer_id, order_date, current_stock
    FROM order_details l LEFT JOIN customer_orders o ON o.id = order_id LEFT JOIN products p ON p.id = product_id),
sold AS (SELECT product_id, sum(quantity) AS units FROM lines WHERE order_date >= DATE '2025-12-02' GROUP BY ALL),
of_products AS (
    SELECT product_id::VARCHAR AS lookup_key,
           coalesce(production_cost, 0) AS production_cost,
           coalesce(current_price, 0) AS current_price,
           coalesce(average_rating, 0)::DOUBLE AS product_average_rating,
           if(units <> 0, trunc(p.current_stock / (units * 1000000 // 30 / 1e6)), 9999) AS stock_coverage_days,
           coalesce(pending_quantity, 0)::DOUBLE AS pending_production
    FROM (SELECT DISTINCT product_id FROM follow_ups WHERE product_id IS NOT NULL)
    LEFT JOIN stars USING (product_id) LEFT JOIN pending USING (product_id) LEFT JOIN sold USING (product_id)
    LEFT JOIN priced ON priced.id = product_id LEFT JOIN products p ON p.id = product_id),
of_customers AS (
    SELECT asked::VARCHAR AS lookup_key,
           (SELECT coalesce(sum(net), 0) FROM lines WHERE customer_id = asked) AS customer_total_spent,
           (SELECT DATE '2025-12-31' - max(order_date) FROM customer_orders WHERE customer_id = asked)::DOUBLE
               AS days_since_last_order
    FROM (SELECT DISTINCT customer_id AS asked FROM follow_ups WHERE customer_id IS NOT NULL)),
of_orders AS (
    SELECT asked::VARCHAR AS lookup_key, coalesce(sum(net), 0) AS order_value,
           coalesce(bool_and(quantity <= current_stock), true)::DOUBLE AS order_shippability
    FROM (SELECT DISTINCT order_id AS asked FROM follow_ups WHERE order_id IS NOT NULL)
    LEFT JOIN lines ON order_id = asked GROUP BY asked),
of_days AS (
    SELECT asked::VARCHAR AS lookup_key,
           coalesce(sum(quantity::BIGINT * production_time_hours), 0)::DOUBLE AS daily_production_load
    FROM (SELECT sent_at::DATE AS asked FROM follow_ups
          UNION SELECT order_date FROM company_orders WHERE id IN (SELECT company_order_id FROM follow_ups))
    LEFT JOIN company_orders ON order_date = asked LEFT JOIN products p ON p.id = product_id GROUP BY asked)
SELECT function_name, lookup_key, answer FROM (
    FROM of_products UNPIVOT INCLUDE NULLS (answer FOR function_name IN (COLUMNS(* EXCLUDE lookup_key)))
    UNION ALL FROM of_customers UNPIVOT INCLUDE NULLS (answer FOR function_name IN (COLUMNS(* EXCLUDE lookup_key)))
    UNION ALL FROM of_orders UNPIVOT INCLUDE NULLS (answer FOR function_name IN (COLUMNS(* EXCLUDE lookup_key)))
    UNION ALL FROM of_days UNPIVOT INCLUDE NULLS (answer FOR function_name IN (COLUMNS(* EXCLUDE lookup_key))))
