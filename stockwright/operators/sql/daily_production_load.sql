WITH
-- include: _booked
SELECT o.order_date, coalesce(sum(total_hours), 0)::BIGINT AS load_hours
FROM company_orders o LEFT JOIN booked USING (id) GROUP BY o.order_date
