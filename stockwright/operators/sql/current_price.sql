WITH
-- include: _priced
SELECT id AS product_id, current_price FROM priced
