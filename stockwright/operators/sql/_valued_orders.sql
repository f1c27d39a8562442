-- include: _net_lines
, valued_orders AS (
    SELECT o.*,
           (SELECT coalesce(sum(net), 0) FROM net_lines WHERE order_id = o.id) AS order_value,
           (SELECT coalesce(sum(quantity), 0) FROM net_lines WHERE order_id = o.id) AS units
    FROM customer_orders o
)
