WITH
-- include: _sales
SELECT first_name || ' ' || last_name AS customer_name, order_date, product_name, quantity,
       unit_price AS base_unit_price, discount AS discount_percent, net AS final_value
FROM sales JOIN customers ON customers.id = customer_id
ORDER BY order_date DESC
