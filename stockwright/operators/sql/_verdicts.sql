verdicts AS (
    SELECT DISTINCT seq, sent_at, role_name, action_name, object_name,
        CASE lower(role_name)
        WHEN 'manager' THEN CASE
            WHEN action_name IN ('insert', 'update', 'delete') THEN 'denied'
            WHEN action_name = 'select' THEN 'allowed'
            WHEN kind IN ('execute order_value', 'execute customer_total_spent') THEN 'allowed'
            ELSE 'not_granted' END
        WHEN 'warehouseworker' THEN CASE
            WHEN kind IN ('select company_orders', 'select products', 'select order_details',
                          'execute complete_production') THEN 'allowed'
            WHEN kind = 'update products' AND list_distinct(column_names) = ['current_stock']
                 AND list_count(column_names) = len(column_names) THEN 'allowed'
            ELSE 'not_granted' END
        WHEN 'salesperson' THEN CASE
            WHEN kind IN ('select components', 'select suppliers') THEN 'denied'
            WHEN kind SIMILAR TO '(select|insert|update) (customers|addresses)|select products'
              OR kind SIMILAR TO '(insert|delete) (customer_orders|order_details)'
              OR action_name = 'execute' AND object_name IN (
                  'production_cost', 'place_order', 'check_availability', 'register_customer', 'cancel_order')
            THEN 'allowed'
            ELSE 'not_granted' END
        ELSE 'not_granted' END AS verdict
    FROM (SELECT *, action_name || ' ' || object_name AS kind FROM requests)
)
