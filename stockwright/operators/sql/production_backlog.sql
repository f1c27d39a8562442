WITH RECURSIVE
-- include: _booked
, days AS (
    SELECT work_date,
           (SELECT coalesce(sum(total_hours), 0)::BIGINT FROM booked WHERE order_date = work_date) AS load_hours
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS work_date
          FROM booked)
), carried AS (
    SELECT min(work_date) - 1 AS work_date, 0::BIGINT AS backlog_hours FROM days
    UNION ALL
    SELECT d.work_date, greatest(c.backlog_hours + d.load_hours - 160, 0)
    FROM carried c JOIN days d ON d.work_date = c.work_date + 1
)
SELECT work_date, load_hours, load_hours > 160 AS overbooked, backlog_hours FROM days JOIN carried USING (work_date)
