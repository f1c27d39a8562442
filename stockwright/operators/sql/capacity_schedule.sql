WITH
-- include: _booked
, queue AS (
    SELECT *, 160 * (order_date - min(order_date) OVER ()) AS opening,
           sum(total_hours) OVER (ORDER BY order_date, id) - total_hours AS hours_ahead
    FROM booked WHERE quantity > 0 AND production_time_hours > 0
)
SELECT id AS company_order_id, order_date, total_hours,
       (hours_ahead + max(opening - hours_ahead) OVER (ORDER BY order_date, id) - opening)::BIGINT AS wait_hours,
       (wait_hours + total_hours + 159) // 160 AS days_to_finish
FROM queue
