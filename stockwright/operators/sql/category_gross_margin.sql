WITH
-- include: _sales
,
-- include: _priced
SELECT sales_year, sales_month, s.category_id, sum(net) AS revenue,
       sum(quantity * unit_price * discount / 100) AS discount_given,
       sum(quantity * production_cost) AS cost_of_goods,
       sum(net) - sum(quantity * production_cost) AS gross_profit
FROM sales s JOIN priced ON priced.id = product_id
WHERE discount IS NOT NULL AND s.category_id IN (SELECT id FROM categories)
GROUP BY ALL
