WITH
-- include: _pending
SELECT id AS product_id, coalesce(pending_quantity, 0) AS pending_quantity
FROM products LEFT JOIN pending ON product_id = id
