WITH marked AS (
    SELECT *, id = max(id) OVER (PARTITION BY product_id, customer_id) AS kept,
           EXISTS (SELECT 1 FROM order_details l JOIN customer_orders o ON o.id = l.order_id
                   WHERE l.product_id = r.product_id AND o.customer_id = r.customer_id) AS bought
    FROM reviews r WHERE product_id IN (SELECT id FROM products)
)
SELECT product_id,
       count(*) FILTER (kept AND bought) AS verified_reviews, avg(rating) FILTER (kept AND bought) AS verified_rating,
       count(*) FILTER (kept AND NOT bought) AS other_reviews, avg(rating) FILTER (kept AND NOT bought) AS other_rating,
       count(*) FILTER (NOT kept) AS repeats_dropped
FROM marked GROUP BY product_id
