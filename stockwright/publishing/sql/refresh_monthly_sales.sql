WITH
-- include: _sales
, marked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM requests r WHERE r.order_id = sales.order_id
                          AND action_name = 'execute' AND object_name = 'cancel_order') AS remains
    FROM sales
)
SELECT sales_year, sales_month, product_name, if(bool_or(remains), 'updated', 'deleted') AS change_kind,
       count(*) FILTER (NOT remains) AS lines_removed,
       (sum(quantity) FILTER (remains))::BIGINT AS total_quantity, sum(net) FILTER (remains) AS total_revenue
FROM marked GROUP BY sales_year, sales_month, product_name HAVING lines_removed > 0
