WITH
-- include: _booked
SELECT id AS company_order_id, product_name, quantity FROM booked
