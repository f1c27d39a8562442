WITH
-- include: _booked
, completed AS (
    SELECT DISTINCT company_order_id FROM requests WHERE action_name = 'execute' AND object_name = 'complete_production'
)
SELECT order_date, sum(total_hours)::BIGINT AS booked_hours,
       sum(if(company_order_id IS NULL, 0, total_hours))::BIGINT AS released_hours,
       booked_hours - released_hours AS load_hours
FROM booked LEFT JOIN completed ON company_order_id = id GROUP BY order_date
