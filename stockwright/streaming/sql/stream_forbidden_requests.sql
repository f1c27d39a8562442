WITH
-- include: _verdicts
SELECT date_trunc('hour', sent_at) AS hour_start,
       CASE lower(verdicts.role_name) WHEN 'manager' THEN 'Manager' WHEN 'warehouseworker' THEN 'WarehouseWorker'
                                      WHEN 'salesperson' THEN 'SalesPerson' ELSE 'other' END AS role_name,
       count(*) AS request_count, count(*) FILTER (verdict <> 'allowed') AS forbidden_count
FROM verdicts GROUP BY 1, 2
