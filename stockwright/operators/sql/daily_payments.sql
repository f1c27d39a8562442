WITH
-- include: _valued_orders
SELECT payment.payment_date::DATE AS paid_on, count(*) AS payments, sum(order_value) AS amount,
       avg(payment.payment_date::DATE - order_date) AS average_days_to_pay
FROM valued_orders WHERE payment.payment_date IS NOT NULL GROUP BY paid_on
