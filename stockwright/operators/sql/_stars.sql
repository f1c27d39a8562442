stars AS (
    SELECT product_id, count(*) AS review_count, arg_max(rating, id) AS latest_rating,
           (((1000 * sum(rating) // count(*) + 5) // 10) / 100)::DECIMAL(3, 2) AS average_rating
    FROM reviews GROUP BY product_id
)
