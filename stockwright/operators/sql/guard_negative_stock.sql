SELECT DISTINCT seq, product_id, p.current_stock AS old_stock,
       if(list_contains(column_names, 'current_stock'), r.current_stock, p.current_stock) AS new_stock
FROM requests r JOIN products p ON p.id = product_id
WHERE action_name = 'update' AND object_name = 'products' AND new_stock < 0
