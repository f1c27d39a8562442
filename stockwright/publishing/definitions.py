"""Spark SQL definitions of the catalog's views and functions, in a form that can be persisted.

Each returns the same result as the job of the same name. `{name}` is a placeholder for a table or a
previously defined view, and `{today}` and `{window_start}` for dates derived from `as_of`. Periods are
derived from `order_month` so that filtering on them enables partition pruning in a stored database.
"""

from typing import NamedTuple

from stockwright import policy

_NET_AMOUNT_SQL = "l.quantity * l.unit_price * (1 - l.discount / 100)"
_FULL_NAME_SQL = "concat(first_name, ' ', last_name)"
_ENRICHED_LINES_SQL = """
    {order_details} l JOIN {products} p ON p.id = l.product_id
    JOIN ({customer_orders} o JOIN {customers} c ON c.id = o.customer_id) ON o.id = l.order_id"""
_ELEMENTS_JOIN_SQL = "{product_elements} e JOIN {components} c ON c.id = e.component_id"
_PRODUCTION_JOIN_SQL = "{company_orders} o JOIN {products} p ON p.id = o.product_id"


def _build_sales_sql(**period_exprs: str) -> str:
    period_exprs = {"sales_year": "year(order_month)", **period_exprs}
    return f"""
        SELECT {", ".join(period_exprs)}, product_name, sum(units) AS total_quantity, sum(revenue) AS total_revenue
        FROM (SELECT {", ".join(f"{expr} AS {name}" for name, expr in period_exprs.items())},
                     product_id, sum(quantity) AS units, sum({_NET_AMOUNT_SQL}) AS revenue
              FROM {{order_details}} l JOIN {{customer_orders_by_month}} o ON o.id = l.order_id GROUP BY ALL)
        JOIN {{products}} p ON p.id = product_id GROUP BY ALL"""


PRICED_PRODUCTS_SQL = f"""
    SELECT p.*, components_cost, labor_price + coalesce(components_cost, 0) AS production_cost,
           (labor_price + coalesce(components_cost, 0)) * coalesce(margin, 1) AS current_price
    FROM {{products}} p
    LEFT JOIN (SELECT product_id, sum(quantity * unit_price) AS components_cost FROM {_ELEMENTS_JOIN_SQL} GROUP BY ALL)
    ON product_id = p.id"""

VIEWS = {
    "weekly_sales": _build_sales_sql(
        sales_week="int(ceil((dayofyear(order_date) + dayofweek(trunc(order_date, 'year')) - 1) / 7))"
    ),
    "monthly_sales": _build_sales_sql(sales_month="month(order_month)"),
    "quarterly_sales": _build_sales_sql(sales_quarter="quarter(order_month)"),
    "yearly_sales": _build_sales_sql(),
    "product_sales_volume": """
        SELECT product_id, product_name, total_sold
        FROM (SELECT product_id, sum(quantity) AS total_sold FROM {order_details} GROUP BY ALL)
        JOIN {products} p ON p.id = product_id""",
    "order_lines_summary": f"""
        SELECT order_id, order_date, customer_id, {_FULL_NAME_SQL} AS customer_name, product_name, quantity,
               unit_price AS base_unit_price, discount, {_NET_AMOUNT_SQL} AS final_line_total
        FROM {_ENRICHED_LINES_SQL}""",
    "customer_order_history": f"""
        SELECT customer_id, first_name, last_name, order_id, order_date, product_name, quantity
        FROM {_ENRICHED_LINES_SQL}""",
    "shipment_status": """
        SELECT shipment_id, o.id AS order_id, shipper_name, city, country
        FROM {customer_orders} o JOIN {addresses} a ON a.id = o.address_id
        WHERE shipment_id IS NOT NULL AND shipper_name IS NOT NULL""",
    "product_reviews": f"""
        SELECT product_name, {_FULL_NAME_SQL} AS customer_name, rating, review
        FROM {{reviews}} r JOIN {{products}} p ON p.id = r.product_id JOIN {{customers}} c ON c.id = r.customer_id""",
    "product_cost_breakdown": """
        SELECT id AS product_id, product_name, labor_price AS labor_cost, components_cost,
               production_cost AS total_production_cost
        FROM {priced_products} WHERE components_cost IS NOT NULL""",
    "bill_of_materials": f"""
        SELECT product_id, product_name, component_name, quantity, unit_price,
               quantity * unit_price AS component_total_cost
        FROM {_ELEMENTS_JOIN_SQL} JOIN {{products}} p ON p.id = e.product_id""",
    "supplier_price_list": "SELECT supplier_name, component_name, unit_price FROM {components}",
    "production_plan": f"SELECT o.id AS company_order_id, product_name, quantity FROM {_PRODUCTION_JOIN_SQL}",
}


class SqlFunction(NamedTuple):
    """A single-key lookup function. `values` selects `(key, value)` rows; unmatched keys return `fallback`."""

    returns: str
    fallback: object
    values: str
    key_type: str = "BIGINT"


FUNCTIONS = {
    "production_cost": SqlFunction(
        "DOUBLE", 0, "SELECT id, production_cost FROM {priced_products}"
    ),
    "current_price": SqlFunction(
        "DOUBLE", 0, "SELECT id, current_price FROM {priced_products}"
    ),
    "product_average_rating": SqlFunction(
        "DECIMAL(3,2)",
        0,
        "SELECT product_id, ((200 * sum(rating) + count(*)) div (2 * count(*))) * 0.01 AS stars "
        "FROM {reviews} GROUP BY product_id",
    ),
    "stock_coverage_days": SqlFunction(
        "BIGINT",
        policy.UNSOLD_COVERAGE_DAYS,
        f"""
        SELECT product_id,
               bigint(current_stock / ((units * 1000000 div {policy.SALES_WINDOW_DAYS}) / 1000000)) AS days
        FROM (SELECT product_id, nullif(sum(quantity), 0) AS units
              FROM {{order_details}} l JOIN {{customer_orders_by_month}} o ON o.id = l.order_id
              WHERE order_date >= {{window_start}} AND order_month >= trunc({{window_start}}, 'month')
              GROUP BY product_id)
        LEFT JOIN {{products}} p ON p.id = product_id WHERE units IS NOT NULL""",
    ),
    "pending_production": SqlFunction(
        "BIGINT",
        0,
        "SELECT product_id, sum(quantity) AS units FROM {company_orders} GROUP BY ALL",
    ),
    "order_value": SqlFunction(
        "DOUBLE",
        0,
        f"SELECT order_id, coalesce(sum({_NET_AMOUNT_SQL}), 0) AS amount FROM {{order_details}} l GROUP BY order_id",
    ),
    "order_shippability": SqlFunction(
        "BOOLEAN",
        "true",
        """
        SELECT order_id, bool_and(quantity <= current_stock) AS shippable
        FROM {order_details} l JOIN {products} p ON p.id = l.product_id GROUP BY ALL""",
    ),
    "customer_total_spent": SqlFunction(
        "DOUBLE",
        0,
        """
        SELECT customer_id, sum(v.value) AS amount
        FROM {customer_orders} o JOIN {order_value_values} v ON v.key = o.id GROUP BY ALL""",
    ),
    "days_since_last_order": SqlFunction(
        "INT",
        "null",
        "SELECT customer_id, datediff({today}, max(order_date)) AS days FROM {customer_orders} GROUP BY ALL",
    ),
    "daily_production_load": SqlFunction(
        "BIGINT",
        0,
        f"SELECT order_date, sum(bigint(quantity) * production_time_hours) AS hours FROM {_PRODUCTION_JOIN_SQL} GROUP BY ALL",
        key_type="DATE",
    ),
}

# `SELECT * FROM check_availability(product, units)` returns one quote, or no rows for an unknown product.
AVAILABILITY_CHECK_SQL = f"""
    (wanted BIGINT, units INT)
    RETURNS TABLE (product_name STRING, production_cost DOUBLE, quoted_price DOUBLE, current_price DOUBLE,
                   status STRING, wait_hours BIGINT)
    RETURN SELECT product_name, production_cost, production_cost * {policy.QUOTE_MARKUP}, current_price,
                  if(current_stock >= units, 'in_stock', 'needs_production'),
                  if(current_stock >= units, 0, (bigint(units) - current_stock) * production_time_hours)
           FROM {{priced_products}} WHERE id = wanted"""
