SELECT product_id, product_name, sum(quantity)::BIGINT AS total_sold
FROM order_details JOIN products ON products.id = product_id
GROUP BY ALL
