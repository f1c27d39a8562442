WITH RECURSIVE homes AS (
    SELECT customer_id,
           min(customer_id) OVER (
               PARTITION BY lower(rtrim(address_line_1, ' ')), lower(rtrim(city, ' ')), lower(rtrim(country, ' '))
           ) AS neighbour
    FROM addresses WHERE customer_id IN (SELECT id FROM customers)
), links AS (
    SELECT customer_id AS here, neighbour AS there FROM homes UNION SELECT neighbour, customer_id FROM homes
), reached AS (
    SELECT id AS origin, id AS customer_id FROM customers
    UNION
    SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE there > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
