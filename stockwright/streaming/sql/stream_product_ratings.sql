WITH
-- include: _stars
SELECT product_id, review_count, average_rating, latest_rating FROM stars WHERE product_id IN (SELECT id FROM products)
