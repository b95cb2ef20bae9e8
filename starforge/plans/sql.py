"""Common table expressions (CTEs) shared by the subpackages' DuckDB queries.

The SQL reads the source tables as views and favours clarity and correctness over scalability.
"""

CALENDAR_SPAN = "BETWEEN DATE '2010-01-01' AND DATE '2021-03-19'"

_SHARED_CTES = f"""
names AS (
    SELECT person_id, concat(first_name, ' ', middle_name, ' ', last_name) AS customer_name FROM persons
),
staged_customers AS (
    SELECT customer_id, person_id, customer_name, city, address_id, linked_on
    FROM customer_accounts JOIN names USING (person_id)
    JOIN person_addresses USING (person_id) JOIN addresses USING (address_id)
    WHERE store_id IS NULL AND address_type = 2
),
customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name, city
    FROM (FROM staged_customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
    WHERE city IS NOT NULL
),
snapshot_dates AS (
    SELECT snapshot_date, row_number() OVER by_date AS snapshot_no,
           lag(snapshot_date) OVER by_date AS previous_date, lead(snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
    WINDOW by_date AS (ORDER BY snapshot_date)
),
products AS (
    SELECT product_id, snapshot_date, product_name, product_number,
           coalesce(category_name, 'NONE') AS product_category,
           coalesce(subcategory_name, 'NONE') AS product_subcategory
    FROM product_snapshots LEFT JOIN product_subcategories USING (subcategory_id)
    LEFT JOIN product_categories USING (category_id)
),
first_products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, * EXCLUDE (snapshot_date)
    FROM products WHERE snapshot_date = DATE '2011-05-31'
),
latest_products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, * EXCLUDE (snapshot_date)
    FROM products WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
),
product_versions AS (
    SELECT product_id, product_name, product_number, product_category, product_subcategory,
           min(snapshot_date) AS valid_from, max(coalesce(next_date - 1, DATE '2099-12-31')) AS valid_to
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY product_id, product_name, product_number, product_category, product_subcategory
            ORDER BY snapshot_date) AS run
        FROM products JOIN snapshot_dates USING (snapshot_date))
    GROUP BY 1, 2, 3, 4, 5, run
),
customer_versions AS (
    SELECT customer_id, customer_name, city, linked_on AS valid_from,
           coalesce(lead(linked_on) OVER (PARTITION BY customer_id ORDER BY linked_on) - 1,
                    DATE '2099-12-31') AS valid_to
    FROM (
        FROM (FROM staged_customers WHERE city IS NOT NULL
              QUALIFY address_id = max(address_id) OVER (PARTITION BY customer_id, linked_on))
        QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY customer_id ORDER BY linked_on))
),
order_lines AS (
    SELECT *, order_date::DATE AS order_day, unit_price * order_qty AS amount
    FROM order_details JOIN order_headers USING (sales_order_id)
),
customer_lines AS (
    FROM order_lines JOIN customers USING (customer_id)
    WHERE online_order_flag AND amount IS NOT NULL AND order_day {CALENDAR_SPAN}
),
sales AS (FROM customer_lines JOIN latest_products USING (product_id)),
staged_sales AS (
    SELECT customer_id, product_id, sales_order_id, order_day, order_qty, amount::DECIMAL(19,4) AS line_total
    FROM order_lines JOIN latest_products USING (product_id) JOIN customer_accounts USING (customer_id)
    JOIN persons USING (person_id) JOIN person_addresses USING (person_id)
    WHERE online_order_flag AND store_id IS NULL AND address_type = 2
)"""

FACT_MEASURES = (
    "sum(order_qty)::BIGINT AS order_qty, sum(amount)::DECIMAL(19,4) AS line_total"
)
TOTALS = "sum(amount)::DECIMAL(38,4) AS revenue, sum(order_qty)::BIGINT AS units"


def build_query(*parts: str) -> str:
    """Build a query on the shared CTEs. `parts` holds any additional CTEs followed by the final SELECT."""
    return f"WITH {', '.join([_SHARED_CTES, *parts[:-1]])} {parts[-1]}"
