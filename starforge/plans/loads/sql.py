"""What the loads leave in the warehouse, stated in DuckDB SQL straight from the source tables."""

from starforge.plans.sql import CALENDAR_SPAN, FACT_MEASURES, build_query

_FIRST_VERSION = "DATE '2011-05-31' AS valid_from, DATE '2099-12-31' AS valid_to"
_SALE_COLUMNS = "sales_order_id, product_id, customer_id, order_day"
_DIMENSION_KEYS = "customer_key, product_key, order_day - DATE '2009-12-31' AS date_key"

CUSTOMER_DIMENSION_LOAD = build_query(f"SELECT *, {_FIRST_VERSION} FROM customers")
PRODUCT_DIMENSION_LOAD = build_query(f"SELECT *, {_FIRST_VERSION} FROM first_products")

DATE_DIMENSION_LOAD = """
SELECT n + 1 AS date_key, DATE '2010-01-01' + n::INT AS calendar_date, dayname(calendar_date) AS weekday_name,
       monthname(calendar_date) AS month_name, (dayofweek(calendar_date) + 1)::SMALLINT AS weekday_number,
       (SELECT count(*) FROM order_headers WHERE order_date::DATE = DATE '2010-01-01' + n::INT) AS order_count
FROM range(4096) AS days(n)"""

_MERGED_PRODUCTS_CTE = """
earlier AS (SELECT * EXCLUDE (product_key) FROM first_products),
later AS (SELECT * EXCLUDE (snapshot_date) FROM products WHERE snapshot_date = DATE '2014-01-01'),
closed AS (SELECT product_id FROM (FROM earlier EXCEPT FROM later) WHERE EXISTS (FROM later)),
merged_products AS (
    SELECT *, DATE '2011-05-31' AS valid_from,
           if(product_id IN (FROM closed), DATE '2013-12-31', DATE '2099-12-31') AS valid_to
    FROM first_products
    UNION ALL
    SELECT (SELECT count(*) FROM earlier) + row_number() OVER (ORDER BY product_id), *,
           DATE '2014-01-01', DATE '2099-12-31'
    FROM (FROM later EXCEPT FROM earlier)
)"""
PRODUCT_SCD2_MERGE = build_query(_MERGED_PRODUCTS_CTE, "FROM merged_products")

_INITIAL_FACTS = f"""
SELECT {_SALE_COLUMNS}, {_DIMENSION_KEYS}, {FACT_MEASURES}
FROM customer_lines JOIN first_products USING (product_id)
WHERE order_day <= DATE '2013-12-31' GROUP BY ALL"""
WAREHOUSE_INITIAL_LOAD = build_query(_INITIAL_FACTS)

WAREHOUSE_INCREMENTAL_LOAD = build_query(
    _MERGED_PRODUCTS_CTE,
    f"""
    SELECT {_SALE_COLUMNS}, valid_from AS product_valid_from, {_DIMENSION_KEYS}, {FACT_MEASURES}
    FROM customer_lines JOIN merged_products USING (product_id)
    WHERE order_day > DATE '2013-12-31' AND valid_to = DATE '2099-12-31' GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, DATE '2011-05-31' AS product_valid_from FROM ({_INITIAL_FACTS})""",
)

WAREHOUSE_FULL_REFRESH = build_query(
    f"SELECT {_SALE_COLUMNS}, {_DIMENSION_KEYS}, {FACT_MEASURES} FROM sales GROUP BY ALL"
)

_PERIODIC_FACTS_CTE = f"""
periodic_facts AS (
    SELECT {_SALE_COLUMNS}, snapshot_date AS load_date, valid_from AS product_valid_from, {FACT_MEASURES}
    FROM customer_lines JOIN product_versions USING (product_id)
    JOIN snapshot_dates ON snapshot_date BETWEEN valid_from AND valid_to
    WHERE (previous_date IS NULL OR order_day >= snapshot_date)
      AND (next_date IS NULL OR (order_date < next_date AND received_at < next_date))
    GROUP BY ALL
)"""
WAREHOUSE_RECURRING_LOADS = build_query(_PERIODIC_FACTS_CTE, "FROM periodic_facts")

LATE_FACT_BACKFILL = build_query(
    _PERIODIC_FACTS_CTE,
    f"""
    SELECT * EXCLUDE (load_date), false AS backfilled FROM periodic_facts
    UNION ALL
    SELECT {_SALE_COLUMNS}, valid_from, {FACT_MEASURES}, true
    FROM customer_lines ANTI JOIN periodic_facts USING (sales_order_id, product_id)
    JOIN product_versions USING (product_id)
    WHERE order_day BETWEEN valid_from AND valid_to GROUP BY ALL""",
)

SALES_STAGING_LOAD = build_query("FROM staged_sales")

LOAD_RUN_LOG = """
SELECT row_number() OVER (ORDER BY snapshot_date) AS run_id, 'Row inserted at =>' AS message,
       snapshot_date::TIMESTAMP AS logged_at, count(*) AS rows_staged
FROM product_snapshots GROUP BY snapshot_date"""

PRODUCT_SOURCE_MAINTENANCE = """
WITH latest AS (FROM product_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)),
inserted AS (
    FROM latest
    UNION ALL BY NAME
    SELECT coalesce(max(product_id), 0) + 1 AS product_id, 'Sample Crate' AS product_name,
           'SC-0001' AS product_number, 12 AS standard_cost, 9 AS list_price
    FROM latest
)
SELECT product_id, product_name || if(list_price < standard_cost, ' (repriced)', '') AS product_name,
       product_number, subcategory_id, standard_cost,
       if(list_price < standard_cost, standard_cost, list_price) AS list_price, product_line
FROM inserted WHERE product_line IS DISTINCT FROM 'E'"""

PRODUCT_OVERWRITE_UPSERT = build_query(
    """seen AS (
        SELECT product_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
        FROM product_snapshots GROUP BY ALL)""",
    """
    SELECT row_number() OVER (ORDER BY first_seen, product_id) AS product_key, * EXCLUDE (snapshot_date)
    FROM products JOIN seen USING (product_id) WHERE snapshot_date = last_seen""",
)

ORDER_SURROGATE_KEYS = """
SELECT *, row_number() OVER (ORDER BY load_no, sales_order_id) AS order_key
FROM (SELECT sales_order_id, if(received_at < TIMESTAMP '2014-01-01', 1, 2) AS load_no FROM order_headers)"""

_MERGED_CUSTOMERS_CTE = """
later_staged AS (
    SELECT customer_id, concat(first_name, ' ', middle_name, ' ', last_name) AS customer_name, city,
           count(*) OVER (PARTITION BY customer_id) = 1 AND city IS NOT NULL AS usable
    FROM later_customer_accounts JOIN later_persons USING (person_id)
    JOIN later_person_addresses USING (person_id) JOIN later_addresses USING (address_id)
    WHERE store_id IS NULL AND address_type = 2
),
opened AS (
    SELECT * EXCLUDE (usable) FROM later_staged WHERE usable EXCEPT SELECT * EXCLUDE (customer_key) FROM customers
),
ended AS (
    SELECT customer_id FROM opened
    UNION SELECT customer_id FROM customers ANTI JOIN later_staged USING (customer_id) WHERE EXISTS (FROM later_staged)
),
merged_customers AS (
    SELECT *, DATE '2011-05-31' AS valid_from,
           if(customer_id IN (FROM ended), DATE '2013-12-31', DATE '2099-12-31') AS valid_to
    FROM customers
    UNION ALL
    SELECT (SELECT count(*) FROM customers) + row_number() OVER (ORDER BY customer_id), *,
           DATE '2014-01-01', DATE '2099-12-31'
    FROM opened
)"""
CUSTOMER_SCD2_MERGE = build_query(_MERGED_CUSTOMERS_CTE, "FROM merged_customers")

WAREHOUSE_CUSTOMER_CHANGE_LOAD = build_query(
    _MERGED_CUSTOMERS_CTE,
    _MERGED_PRODUCTS_CTE,
    f"""
    SELECT sales_order_id, product_id, customer_id, customer_key, city, order_day,
           buyer.valid_from AS customer_valid_from, item.valid_from AS product_valid_from, {FACT_MEASURES}
    FROM order_lines JOIN merged_customers AS buyer USING (customer_id) JOIN merged_products AS item USING (product_id)
    WHERE online_order_flag AND amount IS NOT NULL AND order_day {CALENDAR_SPAN}
      AND greatest(order_day, DATE '2011-05-31') BETWEEN buyer.valid_from AND buyer.valid_to
      AND greatest(order_day, DATE '2011-05-31') BETWEEN item.valid_from AND item.valid_to
    GROUP BY ALL""",
)

STAGING_KEY_UPDATE = build_query(
    _MERGED_CUSTOMERS_CTE,
    _MERGED_PRODUCTS_CTE,
    f"""
    SELECT staged_sales.*, customer_key, product_key,
           if(order_day {CALENDAR_SPAN}, order_day - DATE '2009-12-31', NULL) AS date_key,
           buyer.valid_from AS customer_valid_from, item.valid_from AS product_valid_from
    FROM staged_sales
    LEFT JOIN (FROM merged_customers QUALIFY valid_from = max(valid_from) OVER (PARTITION BY customer_id)) AS buyer
        USING (customer_id)
    LEFT JOIN (FROM merged_products WHERE valid_to = DATE '2099-12-31') AS item USING (product_id)""",
)

WAREHOUSE_LIMITS_ENFORCEMENT = build_query(
    """judged_customers AS (
        SELECT customer_id,
               CASE WHEN length(customer_name) > 100 THEN 'customer_name' WHEN length(city) > 30 THEN 'city'
               END AS customer_fault,
               row_number() OVER (PARTITION BY customer_fault ORDER BY customer_id) AS customer_no
        FROM customers)""",
    """judged_products AS (
        SELECT product_id,
               CASE WHEN length(product_name) > 50 THEN 'product_name'
                    WHEN length(product_number) > 25 THEN 'product_number'
                    WHEN length(product_category) > 50 THEN 'product_category'
                    WHEN length(product_subcategory) > 50 THEN 'product_subcategory' END AS product_fault,
               row_number() OVER (PARTITION BY product_fault ORDER BY product_id) AS product_no
        FROM latest_products)""",
    """sums AS (
        SELECT sales_order_id, product_id, customer_id,
               sum(order_qty)::BIGINT AS order_qty, sum(amount)::DECIMAL(38,4) AS line_total
        FROM sales GROUP BY ALL)""",
    """
    SELECT sales_order_id, product_id, customer_id,
           coalesce(customer_fault, product_fault,
                    CASE WHEN order_qty NOT BETWEEN -32768 AND 32767 THEN 'order_qty'
                         WHEN line_total NOT BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN 'line_total'
                         ELSE 'loaded' END) AS outcome,
           if(outcome = 'loaded', customer_no, NULL) AS customer_key,
           if(outcome = 'loaded', product_no, NULL) AS product_key, order_qty, line_total
    FROM sums JOIN judged_customers USING (customer_id) JOIN judged_products USING (product_id)""",
)
