requested_lines AS (
    SELECT DISTINCT seq, order_id, product_id,
           if(list_contains(column_names, 'quantity'), quantity, 1) AS quantity,
           if(list_contains(column_names, 'unit_price'), unit_price, 0) AS unit_price,
           if(list_contains(column_names, 'discount'), discount, 0) AS discount
    FROM requests WHERE action_name = 'insert' AND object_name = 'order_details'
)
