SELECT DISTINCT seq, product_id, p.labor_price AS old_price, r.labor_price AS new_price
FROM requests r JOIN products p ON p.id = product_id
WHERE action_name = 'update' AND object_name = 'products' AND list_contains(column_names, 'labor_price')
  AND r.labor_price NOT BETWEEN p.labor_price * 0.1 AND p.labor_price * 2
