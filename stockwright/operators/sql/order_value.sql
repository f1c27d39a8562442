WITH
-- include: _valued_orders
SELECT id AS order_id, order_value FROM valued_orders
