net_lines AS (
    SELECT *, quantity * unit_price * (1 - discount / 100) AS net FROM order_details
)
