WITH
-- include: _sales
, sold AS (
    SELECT sales_year, category_id, product_id, product_name, sum(quantity)::BIGINT AS total_sold
    FROM sales WHERE category_id IN (SELECT id FROM categories) GROUP BY ALL
)
SELECT sales_year, category_id,
       (row_number() OVER (PARTITION BY sales_year, category_id ORDER BY total_sold DESC, product_id))::INT
           AS sales_rank,
       product_id, product_name, total_sold
FROM sold QUALIFY sales_rank <= 10
