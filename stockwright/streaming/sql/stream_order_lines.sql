WITH
-- include: _requested_lines
,
-- include: _priced
, judged AS (
    SELECT seq, quantity, discount, if(unit_price = 0, current_price, unit_price) AS price,
           CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                WHEN o.id IS NULL THEN 'unknown_order'
                WHEN p.id IS NULL THEN 'unknown_product'
                WHEN discount NOT BETWEEN 0 AND 100 THEN 'invalid_discount'
                WHEN quantity < 1 THEN 'invalid_quantity'
                ELSE 'accepted' END AS outcome
    FROM requested_lines LEFT JOIN customer_orders o ON o.id = order_id LEFT JOIN priced p ON p.id = product_id
)
SELECT seq, outcome, if(outcome = 'accepted', price, NULL) AS unit_price,
       quantity * unit_price * (1 - discount / 100) AS line_total
FROM judged
