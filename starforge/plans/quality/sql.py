"""DuckDB SQL equivalents of the exact profiles, constraint checks and reconciliation."""

from starforge.plans.quality.checks import SOURCE_FOREIGN_KEYS
from starforge.plans.quality.profiles import (
    CANDIDATE_GRAINS,
    NULL_PROFILE_TABLES,
    VALUE_PROFILE_COLUMNS,
)
from starforge.plans.sql import CALENDAR_SPAN, build_query

SOURCE_NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count
        FROM {table.name}"""
    for table in NULL_PROFILE_TABLES
    for column in table.columns
)

SOURCE_VALUE_FREQUENCIES = " UNION ALL ".join(
    f"""SELECT '{table.name}.{column}' AS source_column, {column}::VARCHAR AS value_text, count(*) AS row_count,
               count(*) / (SELECT count(*) FROM {table.name}) AS row_share
        FROM {table.name} GROUP BY {column}"""
    for table, columns in VALUE_PROFILE_COLUMNS
    for column in columns
)

CUSTOMERS_WITHOUT_MIDDLE_NAME = """
SELECT customer_id, address_id, person_id, store_id, first_name, last_name, city
FROM customer_accounts JOIN persons USING (person_id)
JOIN person_addresses USING (person_id) JOIN addresses USING (address_id)
WHERE address_type = 2 AND middle_name IS NULL"""

UNUSED_ADDRESSES = (
    "FROM addresses WHERE address_id NOT IN (SELECT address_id FROM person_addresses)"
)

SALES_GRAIN_PROFILE = build_query(
    " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, (SELECT count(*) FROM staged_sales) AS total_rows,
                   count(*) AS distinct_rows, (SELECT count(*) FROM staged_sales) - count(*) AS surplus_rows
            FROM (SELECT DISTINCT {", ".join(columns)} FROM staged_sales)"""
        for grain, columns in CANDIDATE_GRAINS.items()
    )
)

REPEAT_PURCHASE_GROUPS = build_query("""
SELECT * EXCLUDE (sales_order_id), count(*) AS occurrences, count(DISTINCT sales_order_id) AS order_count
FROM staged_sales GROUP BY ALL HAVING count(*) > 1""")

UNRESOLVED_KEY_COUNTS = build_query(
    " UNION ALL ".join(
        f"""SELECT '{dimension}' AS dimension_name, (SELECT count(*) FROM staged_sales) AS staged_rows,
                   count(*) AS unresolved_rows, count(DISTINCT {column}) AS missing_values
            FROM staged_sales WHERE ({column} {match_predicate}) IS NOT TRUE"""
        for dimension, column, match_predicate in (
            ("customer", "customer_id", "IN (SELECT customer_id FROM customers)"),
            ("product", "product_id", "IN (SELECT product_id FROM first_products)"),
            ("date", "order_day", CALENDAR_SPAN),
        )
    )
)

ORDER_LINES_DEDUPLICATE = "SELECT *, count(*) AS copies FROM order_details GROUP BY ALL"

ORDER_LINE_OUTLIERS = """
WITH medians AS (
    SELECT product_id, unit_price AS median_price FROM order_details WHERE unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY unit_price)
            = (count(*) OVER (PARTITION BY product_id) + 1) // 2
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM order_details JOIN medians USING (product_id)
WHERE median_price > 0 AND (unit_price > median_price * 10 OR unit_price * 10 < median_price)"""

CHECK_NOT_NULL = build_query(
    " UNION ALL ".join(
        f"""SELECT sales_order_id, product_id, '{column}' AS column_name, count(*) AS null_rows
            FROM staged_sales WHERE {column} IS NULL GROUP BY ALL"""
        for column in ("order_day", "order_qty", "line_total")
    )
)

CHECK_PRIMARY_KEYS = build_query("""
SELECT 'fact' AS table_name, customer_id, product_id, order_day, sales_order_id,
       if(order_day IS NULL, 'null', 'duplicate') AS violation, count(*) AS row_count
FROM staged_sales GROUP BY ALL HAVING order_day IS NULL OR count(*) > 1
UNION ALL
SELECT 'customer', customer_id, NULL, NULL, NULL, 'duplicate', count(*)
FROM staged_customers GROUP BY customer_id HAVING count(*) > 1""")

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child_table.name}.{column}' AS source_column, {column} AS missing_id, count(*) AS row_count
        FROM {child_table.name} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table.name})
        GROUP BY ALL"""
    for child_table, column, parent_table in SOURCE_FOREIGN_KEYS
)

CHECK_TYPE_BOUNDS = build_query(
    """sizes (column_name, source_id, size, allowed) AS (
        SELECT 'customer_name', person_id, length(customer_name), 100 FROM names
        UNION ALL SELECT 'city', address_id, length(city), 30 FROM addresses
        UNION ALL SELECT 'product_name', product_id, length(product_name), 50 FROM product_snapshots
        UNION ALL SELECT 'product_number', product_id, length(product_number), 25 FROM product_snapshots
        UNION ALL SELECT 'order_qty', sales_order_id, abs(sum(order_qty)), 32767
                  FROM order_details GROUP BY sales_order_id, product_id)""",
    """
    SELECT column_name, source_id, max(size)::BIGINT AS measured, allowed::BIGINT AS allowed
    FROM sizes WHERE size > allowed GROUP BY ALL""",
)

LOAD_RECONCILIATION = build_query(f"""
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
       CASE WHEN received_at IS NULL THEN 'no_order'
            WHEN online_order_flag IS NOT TRUE THEN 'not_online'
            WHEN customer_key IS NULL THEN 'no_customer'
            WHEN product_key IS NULL THEN 'no_product'
            WHEN (order_date::DATE {CALENDAR_SPAN}) IS NOT TRUE THEN 'no_date'
            WHEN order_qty IS NULL OR unit_price IS NULL THEN 'null_measure'
            ELSE 'loaded' END AS outcome,
       count(*) AS line_count, coalesce(sum(order_qty), 0)::BIGINT AS units,
       coalesce(sum(unit_price * order_qty), 0)::DECIMAL(38,4) AS amount
FROM order_details LEFT JOIN order_headers USING (sales_order_id)
LEFT JOIN customers USING (customer_id) LEFT JOIN latest_products USING (product_id)
GROUP BY ALL""")

REFRESH_QUARANTINE_SUMMARY = build_query(f"""
SELECT CASE WHEN customer_key IS NULL THEN 'no_customer' WHEN product_key IS NULL THEN 'no_product'
            WHEN (order_day {CALENDAR_SPAN}) IS NOT TRUE THEN 'no_date'
            WHEN amount IS NULL THEN 'null_measure' END AS reason,
       count(*) AS line_count, count(DISTINCT sales_order_id) AS order_count, sum(amount)::DECIMAL(38,4) AS amount
FROM order_lines LEFT JOIN customers USING (customer_id) LEFT JOIN latest_products USING (product_id)
WHERE online_order_flag AND reason IS NOT NULL GROUP BY ALL""")
