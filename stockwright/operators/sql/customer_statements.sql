WITH valued AS (
    SELECT o.*, (SELECT coalesce(sum(unit_price::VARCHAR::DECIMAL(18, 6) * (quantity * (100 - discount)) * 0.01), 0)
                 FROM order_details WHERE order_id = o.id)::DECIMAL(38, 8) AS amount
    FROM customer_orders o SEMI JOIN customers c ON c.id = o.customer_id),
entries(customer_id, entry_date, charged, paid) AS (
    SELECT customer_id, order_date, amount, 0 FROM valued
    UNION ALL
    SELECT customer_id, coalesce(payment.payment_date::DATE, order_date), 0, amount FROM valued
    WHERE payment IS NOT NULL),
months AS (
    SELECT customer_id, date_trunc('month', entry_date)::DATE AS month_start, sum(charged) AS charged, sum(paid) AS paid
    FROM entries GROUP BY ALL)
SELECT *, sum(charged - paid) OVER (PARTITION BY customer_id ORDER BY month_start) AS closing_balance FROM months
