WITH
-- include: _valued_orders
SELECT year(order_date)::INT AS order_year, shipper_name, country,
       count(*) AS shipments, sum(units)::BIGINT AS total_quantity, sum(order_value) AS total_value
FROM valued_orders JOIN addresses ON addresses.id = address_id
WHERE shipment_id IS NOT NULL AND shipper_name IS NOT NULL
GROUP BY ALL
