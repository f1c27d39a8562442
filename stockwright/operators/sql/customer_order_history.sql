WITH
-- include: _sales
SELECT customer_id, first_name, last_name, order_id, order_date, product_name, quantity
FROM sales JOIN customers ON customers.id = customer_id
