booked AS (
    SELECT o.*, p.product_name, p.production_time_hours, o.quantity::BIGINT * p.production_time_hours AS total_hours
    FROM company_orders o JOIN products p ON p.id = o.product_id
)
