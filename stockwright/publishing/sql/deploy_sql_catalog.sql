WITH
-- include: _priced
,
-- include: _pending
,
-- include: _stars
SELECT product_id, coalesce(production_cost, 0) AS production_cost, coalesce(current_price, 0) AS current_price,
       coalesce(average_rating, 0)::DECIMAL(3, 2) AS average_rating, coalesce(pending_quantity, 0) AS pending_quantity
FROM (SELECT DISTINCT product_id FROM requests WHERE product_id IS NOT NULL)
LEFT JOIN stars USING (product_id) LEFT JOIN pending USING (product_id) LEFT JOIN priced ON id = product_id
