SELECT 'production_cost_by_category' AS report_name, count(*) AS row_count,
       coalesce(sum(produced_quantity), 0)::BIGINT AS total_quantity FROM (
-- include: production_cost_by_category
) UNION ALL SELECT 'projected_inventory', count(*), coalesce(sum(in_production), 0)::BIGINT FROM (
-- include: projected_inventory
) UNION ALL SELECT 'purchase_history', count(*), coalesce(sum(quantity), 0)::BIGINT FROM (
-- include: purchase_history
) UNION ALL SELECT 'weekly_category_sales', count(*), coalesce(sum(quantity_sold), 0)::BIGINT FROM (
-- include: weekly_category_sales
) UNION ALL SELECT 'production_schedule', count(*), coalesce(sum(quantity), 0)::BIGINT FROM (
-- include: production_schedule
)
