WITH
-- include: _priced
SELECT DISTINCT ON (seq) seq, product_name, production_cost, production_cost * 1.4 AS quoted_price,
       if(p.current_stock >= quantity, 'in_stock', 'needs_production') AS status,
       if(p.current_stock >= quantity, 0, (quantity::BIGINT - p.current_stock) * production_time_hours) AS wait_hours
FROM requests JOIN priced p ON p.id = product_id
WHERE action_name = 'execute' AND object_name = 'check_availability'
