SELECT shipment_id, o.id AS order_id, shipper_name, city, country
FROM customer_orders o JOIN addresses ON addresses.id = address_id
WHERE shipment_id IS NOT NULL AND shipper_name IS NOT NULL
