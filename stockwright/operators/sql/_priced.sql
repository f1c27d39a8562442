priced AS (
    SELECT *, labor_price + coalesce(components_cost, 0) AS production_cost, production_cost * margin AS current_price
    FROM (
        SELECT p.*,
               (SELECT sum(e.quantity * c.unit_price)
                FROM product_elements e JOIN components c ON c.id = e.component_id
                WHERE e.product_id = p.id) AS components_cost
        FROM products p
    )
)
