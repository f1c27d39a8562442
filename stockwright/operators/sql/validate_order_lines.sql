WITH
-- include: _requested_lines
SELECT seq, order_id, product_id, quantity, discount,
       concat_ws(',', if(discount NOT BETWEEN 0 AND 100, 'invalid_discount', NULL),
                      if(quantity >= 1, NULL, 'invalid_quantity')) AS problems
FROM requested_lines WHERE problems <> ''
