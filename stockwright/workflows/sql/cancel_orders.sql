WITH asked AS (
    SELECT DISTINCT seq, order_id FROM requests WHERE action_name = 'execute' AND object_name = 'cancel_order'
), cancelled AS (
    SELECT seq, shipment_id IS NOT NULL AS shipment_deleted,
           (SELECT count(*) FROM order_details l WHERE l.order_id = o.id) AS lines_deleted,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_details l
            WHERE l.order_id = o.id AND l.product_id IN (SELECT id FROM products)) AS units_returned
    FROM asked JOIN customer_orders o ON o.id = asked.order_id
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY seq) = 1
)
SELECT seq, order_id, if(lines_deleted IS NULL, 'unknown_order', 'cancelled') AS outcome,
       lines_deleted, units_returned, shipment_deleted
FROM asked LEFT JOIN cancelled USING (seq)
