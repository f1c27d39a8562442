-- include: _net_lines
, sales AS (
    SELECT l.*, o.order_date, o.customer_id, p.product_name, p.category_id,
           year(o.order_date)::INT AS sales_year,
           quarter(o.order_date)::INT AS sales_quarter,
           month(o.order_date)::INT AS sales_month,
           ((dayofyear(o.order_date) + dayofweek(date_trunc('year', o.order_date)) - 1) // 7 + 1)::INT AS sales_week
    FROM net_lines l
    JOIN customer_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
)
