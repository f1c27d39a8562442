WITH
-- include: _priced
SELECT id AS product_id, production_cost FROM priced
