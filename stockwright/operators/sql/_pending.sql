pending AS (
    SELECT product_id, sum(quantity)::BIGINT AS pending_quantity FROM company_orders GROUP BY product_id
)
