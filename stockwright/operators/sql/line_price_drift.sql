WITH
-- include: _sales
,
-- include: _priced
SELECT product_id, sales_year, min(unit_price) AS lowest_price, max(unit_price) AS highest_price,
       sum(quantity * unit_price) / nullif(sum(quantity), 0) AS average_price, current_price,
       average_price / nullif(current_price, 0) AS price_ratio
FROM sales JOIN priced ON priced.id = product_id
GROUP BY product_id, sales_year, current_price
