WITH
-- include: _stars
SELECT id AS product_id, coalesce(average_rating, 0)::DECIMAL(3, 2) AS average_rating
FROM products LEFT JOIN stars ON product_id = id
