WITH
-- include: _priced
SELECT id AS product_id, product_name, labor_price AS labor_cost, components_cost,
       production_cost AS total_production_cost
FROM priced WHERE components_cost IS NOT NULL
