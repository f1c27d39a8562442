WITH
-- include: _sales
SELECT order_id, order_date, customer_id, first_name || ' ' || last_name AS customer_name, product_name, quantity,
       unit_price AS base_unit_price, discount, net AS final_line_total
FROM sales JOIN customers ON customers.id = customer_id
