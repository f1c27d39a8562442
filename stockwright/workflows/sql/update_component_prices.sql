WITH final_prices AS (
    SELECT component_id, arg_max(unit_price, seq) AS final_price
    FROM requests
    WHERE action_name = 'update' AND object_name = 'components'
      AND list_contains(column_names, 'unit_price') AND unit_price IS NOT NULL
    GROUP BY component_id
)
SELECT product_id, count(DISTINCT component_id) FILTER (final_price <> unit_price) AS changed_components,
       margin * (labor_price + sum(quantity * unit_price)) AS old_price,
       margin * (labor_price + sum(quantity * coalesce(final_price, unit_price))) AS new_price
FROM product_elements
JOIN products ON products.id = product_id
JOIN components ON components.id = component_id
LEFT JOIN final_prices USING (component_id)
GROUP BY product_id, margin, labor_price HAVING changed_components > 0
