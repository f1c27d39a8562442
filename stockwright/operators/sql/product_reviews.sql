SELECT product_name, first_name || ' ' || last_name AS customer_name, rating, review
FROM reviews JOIN products ON products.id = product_id JOIN customers ON customers.id = customer_id
