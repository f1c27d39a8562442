WITH
-- include: _booked
SELECT order_date, product_name, quantity, production_time_hours AS unit_hours, total_hours,
       order_date::TIMESTAMP + to_hours(total_hours) AS estimated_completion
FROM booked WHERE quantity > 0 ORDER BY order_date
