"""DuckDB SQL equivalents of the reports. They bypass the star schema, so an incorrect key lookup causes a mismatch."""

from starforge.plans.imports.sql import PROMOTION_BRIDGE_CTE
from starforge.plans.sql import TOTALS, build_query

SALES_BY_CITY_CATEGORY_MONTH = build_query(
    f"SELECT city, product_category, monthname(order_day) AS month_name, {TOTALS} FROM sales GROUP BY ALL"
)

SALES_BY_WEEKDAY = build_query(f"""
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_year), 0)::DOUBLE AS year_share
FROM (SELECT year(order_day)::INT AS order_year, (dayofweek(order_day) + 1)::SMALLINT AS weekday_number,
             dayname(order_day) AS weekday_name, count(DISTINCT order_day) AS sales_days,
             count(DISTINCT sales_order_id) AS order_count, {TOTALS}
      FROM sales GROUP BY ALL)""")

SALES_HIERARCHY_ROLLUP = build_query(
    f"""
SELECT CASE grouping(product_category, product_subcategory, product_id)
            WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS summary_level,
       product_category, product_subcategory, product_id, {TOTALS},
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count
FROM sales GROUP BY ROLLUP (product_category, product_subcategory, product_id) HAVING count(*) > 0"""
)

TOP_PRODUCTS_PER_CITY = build_query(f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id)::INT AS city_rank,
       * EXCLUDE (city)
FROM (SELECT city, product_id, product_name, {TOTALS} FROM sales GROUP BY ALL)
QUALIFY city_rank <= 10""")

PROMOTION_SALES = build_query(
    PROMOTION_BRIDGE_CTE,
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS line_id, * FROM order_lines WHERE amount IS NOT NULL)",
    """
    SELECT promotion_name, start_at, end_at, count(line_id) AS line_count,
           coalesce(sum(amount), 0)::DECIMAL(38,4) AS revenue, coalesce(sum(order_qty), 0)::BIGINT AS units,
           coalesce(fsum(amount::DOUBLE / matches), 0) AS weighted_revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY line_id) AS matches
          FROM bridge LEFT JOIN numbered
          ON numbered.product_id = bridge.product_id AND order_day BETWEEN start_at::DATE AND end_at::DATE)
    GROUP BY ALL""",
)
