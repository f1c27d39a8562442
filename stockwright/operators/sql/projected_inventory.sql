WITH
-- include: _pending
SELECT product_name, current_stock, coalesce(sum(pending_quantity), 0)::BIGINT AS in_production,
       current_stock + in_production AS projected_stock
FROM products LEFT JOIN pending ON product_id = id GROUP BY product_name, current_stock
