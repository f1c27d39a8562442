WITH
-- include: _recently_sold
SELECT id AS product_id, units_sold,
       if(units_sold = 0, 9999, trunc(current_stock / ((units_sold * 1000000 // 30) / 1e6)))::BIGINT AS coverage_days
FROM products JOIN recently_sold USING (id)
