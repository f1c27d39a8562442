WITH
-- include: _priced
,
-- include: _pending
,
-- include: _recently_sold
SELECT id AS product_id, units_sold, current_stock, coalesce(pending.pending_quantity, 0) AS pending_quantity,
       units_sold - current_stock - coalesce(pending.pending_quantity, 0) AS units_to_make,
       units_to_make * production_time_hours AS hours_needed, units_to_make * production_cost AS cost_to_make
FROM priced JOIN recently_sold USING (id) LEFT JOIN pending ON product_id = id
WHERE units_to_make > 0
