"""DuckDB SQL equivalents of the CDC jobs, SCD Type 2 history and point-in-time reports."""

from starforge.plans.sql import TOTALS, build_query
from starforge.sources.shop import SNAPSHOTS

CDC_ADDED_PRODUCTS = """
SELECT * EXCLUDE (subcategory_id) FROM product_snapshots
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY product_id)
    AND snapshot_date > min(snapshot_date) OVER ()"""

CDC_DELETED_PRODUCTS = build_query(
    """
SELECT product_id, next_date AS snapshot_date, next_date - 1 AS valid_to, product_name, product_number
FROM product_snapshots AS was JOIN snapshot_dates USING (snapshot_date)
WHERE next_date IS NOT NULL AND NOT EXISTS (
    FROM product_snapshots AS later WHERE later.product_id = was.product_id AND later.snapshot_date = next_date)"""
)

_WITH_PREVIOUS = """
SELECT this.product_id, this.snapshot_date, this.product_name, this.product_number,
       was.product_name AS old_name, was.product_number AS old_number
FROM product_snapshots AS this JOIN snapshot_dates USING (snapshot_date)
LEFT JOIN product_snapshots AS was ON was.product_id = this.product_id AND was.snapshot_date = previous_date"""

CDC_CHANGED_PRODUCTS = build_query(
    f"""
FROM ({_WITH_PREVIOUS})
QUALIFY snapshot_date > min(snapshot_date) OVER (PARTITION BY product_id)
    AND (old_name IS NULL OR product_name <> old_name OR product_number <> old_number)"""
)

CDC_CHANGED_IGNORING_CASE = build_query(f"""
FROM ({_WITH_PREVIOUS})
WHERE lower(rtrim(product_name, ' ')) <> lower(rtrim(old_name, ' '))
   OR lower(rtrim(product_number, ' ')) <> lower(rtrim(old_number, ' '))""")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(was.{name} IS DISTINCT FROM this.{name}, '{name}', NULL)"
    for name in list(SNAPSHOTS.columns)[2:]
)
SNAPSHOT_ROW_DIFFERENCE = f"""
FROM (
    SELECT product_id,
           CASE WHEN was.product_id IS NULL THEN 'added' WHEN this.product_id IS NULL THEN 'deleted'
                ELSE 'changed' END AS difference,
           if(difference = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM (FROM product_snapshots QUALIFY snapshot_date = min(snapshot_date) OVER ()) AS was
    FULL JOIN (FROM product_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()) AS this
    USING (product_id))
WHERE changed_columns IS DISTINCT FROM ''"""

PRODUCT_SCD2_HISTORY = build_query(
    "SELECT row_number() OVER (ORDER BY valid_from, product_id) AS product_key, * FROM product_versions"
)
CUSTOMER_SCD2_HISTORY = build_query(
    "SELECT row_number() OVER (ORDER BY valid_from, customer_id) AS customer_key, * FROM customer_versions"
)

FACT_VERSION_LOOKUP = build_query("""
SELECT DISTINCT sales_order_id, sale.product_id, order_day, was.valid_from AS then_valid_from,
       this.valid_from AS current_valid_from, coalesce(was.valid_from = this.valid_from, false) AS same_version
FROM order_lines AS sale
LEFT JOIN product_versions AS was
       ON was.product_id = sale.product_id AND order_day BETWEEN was.valid_from AND was.valid_to
LEFT JOIN product_versions AS this ON this.product_id = sale.product_id AND this.valid_to = DATE '2099-12-31'
WHERE online_order_flag AND order_day IS NOT NULL""")

SALES_CATEGORY_AS_WAS_AS_IS = build_query(
    """dated AS (
        SELECT *, (SELECT max(snapshot_date) FROM snapshot_dates WHERE snapshot_date <= order_day) AS snapshot_date
        FROM order_lines WHERE online_order_flag AND order_day IS NOT NULL AND amount IS NOT NULL)""",
    f"""
    SELECT year(order_day)::INT AS order_year, coalesce(was.product_category, 'ABSENT') AS category_then,
           coalesce(this.product_category, 'ABSENT') AS category_now, count(*) AS line_count, {TOTALS}
    FROM dated LEFT JOIN products AS was USING (product_id, snapshot_date)
    LEFT JOIN latest_products AS this USING (product_id) GROUP BY ALL""",
)

SALES_BY_CITY_AS_WAS = build_query(
    f"""
SELECT year(order_day)::INT AS order_year, city, count(DISTINCT sales_order_id) AS order_count, {TOTALS}
FROM order_lines AS sale LEFT JOIN customer_versions AS buyer
     ON buyer.customer_id = sale.customer_id AND order_day BETWEEN valid_from AND valid_to
WHERE online_order_flag AND order_day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
)

LATE_ORDERS_MISSED = build_query("""
SELECT sales_order_id, customer_id, order_date::DATE AS order_day, cutoff_date,
       (received_at::DATE - order_day)::INT AS days_late
FROM (
    SELECT *, (SELECT min(next_date) FROM snapshot_dates WHERE next_date > order_date::DATE) AS cutoff_date
    FROM order_headers)
WHERE online_order_flag AND received_at >= cutoff_date""")

PRODUCTS_UNSOLD_SINCE_MARK = build_query(
    """
SELECT product_id, product_name, product_number,
       product_id IN (SELECT product_id FROM order_lines WHERE order_day <= DATE '2013-12-31') AS sold_before
FROM latest_products
WHERE product_id NOT IN (SELECT product_id FROM order_lines WHERE order_day > DATE '2013-12-31')"""
)
