WITH asked AS (
    SELECT DISTINCT seq, new_product.* FROM requests WHERE action_name = 'execute' AND object_name = 'add_product'
), matched AS (
    SELECT *, (SELECT min(id) FROM categories c
               WHERE lower(rtrim(c.category_name, ' ')) = lower(rtrim(asked.category_name, ' '))) AS found
    FROM asked
), judged AS (
    SELECT *, CASE WHEN found IS NULL THEN 'unknown_category'
                   WHEN length(product_name) <= 255 AND labor_price IS NOT NULL
                        AND production_time_hours IS NOT NULL THEN 'added'
                   ELSE 'invalid_field' END AS outcome
    FROM matched
), added AS (
    SELECT seq, row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM products) AS product_id,
           found AS category_id, 0 AS current_stock, 1.4::DOUBLE AS margin
    FROM judged WHERE outcome = 'added'
)
SELECT seq, outcome, product_id, category_id, current_stock, margin FROM judged LEFT JOIN added USING (seq)
