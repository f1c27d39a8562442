SELECT product_id, product_name, component_name, quantity, unit_price, quantity * unit_price AS component_total_cost
FROM product_elements
JOIN components ON components.id = component_id
JOIN products ON products.id = product_id
