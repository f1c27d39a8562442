WITH
-- include: _priced
,
-- include: _pending
,
-- include: _stars
SELECT p.id AS product_id, product_name, category_name, current_price, coalesce(review_count, 0) AS review_count,
       coalesce(average_rating, 0)::DECIMAL(3, 2) AS average_rating,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_details l WHERE l.product_id = p.id) AS total_sold,
       current_stock, coalesce(pending_quantity, 0) AS pending_quantity
FROM priced p
LEFT JOIN categories ON categories.id = category_id
LEFT JOIN stars ON stars.product_id = p.id
LEFT JOIN pending ON pending.product_id = p.id
