SELECT component_id, supplier_id, supplier_name, component_name,
       sum(o.quantity::BIGINT * e.quantity)::BIGINT AS units_needed, units_needed * unit_price AS purchase_cost,
       count(DISTINCT o.id) AS production_orders, min(order_date) AS first_needed
FROM company_orders o
JOIN product_elements e USING (product_id)
JOIN components ON components.id = component_id
WHERE o.quantity > 0 AND product_id IN (SELECT id FROM products)
GROUP BY component_id, supplier_id, supplier_name, component_name, unit_price
