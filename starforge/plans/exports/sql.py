"""DuckDB SQL equivalents of the exports. JSON is built by string concatenation to control its exact format."""

from starforge.plans.sql import build_query

EMPLOYEE_JSON_EXPORT = """
SELECT person_id, '{' || concat_ws(',', '"JobTitle":' || to_json(employment.job_title),
                                   '"BirthDate":' || to_json(employment.birth_date),
                                   '"MaritalStatus":' || to_json(employment.marital_status)) || '}' AS json_text
FROM persons WHERE employment IS NOT NULL"""

PRODUCT_JSON_EXPORT = build_query("""
SELECT product_id, json_object('P_ID', product_key, 'ProductID', product_id, 'ProductName', product_name,
                               'ProductNumber', product_number, 'ProductCategory', product_category,
                               'ProductSubCategory', product_subcategory)::VARCHAR AS json_text
FROM latest_products WHERE product_category <> 'NONE'""")

_PURCHASES_CTE = """
purchases AS (
    SELECT sales_order_id, product_id, customer_id, customer_name, city, sum(amount)::DECIMAL(19,4) AS purchase
    FROM sales GROUP BY ALL
)"""
_CUSTOMER_OBJECT = """
'{"Name":' || to_json(customer_name) || ',"City":' || to_json(city) || ',"CustomerID":' || customer_id
|| ',"F":[' || string_agg('{"Purchase":' || purchase || '}', ',' ORDER BY purchase) || ']}'"""
_OBJECT_ARRAY = "'[' || string_agg(object, ',' ORDER BY place) || ']' AS json_text"


def _cheapest_objects_cte(partition_clause: str) -> str:
    return f"""
    cheapest AS (
        SELECT *, row_number() OVER ({partition_clause} ORDER BY purchase, customer_id) AS place
        FROM purchases QUALIFY place <= 10),
    objects AS (
        SELECT customer_name, min(place) AS place, {_CUSTOMER_OBJECT} AS object
        FROM (SELECT *, place - row_number() OVER (PARTITION BY customer_id ORDER BY place) AS run FROM cheapest)
        GROUP BY customer_id, customer_name, city, run)"""


CHEAPEST_PURCHASES_LIST = build_query(
    _PURCHASES_CTE,
    "SELECT customer_id, customer_name, city, purchase FROM purchases ORDER BY 4, 1 LIMIT 10",
)

CHEAPEST_PURCHASES_JSON = build_query(
    _PURCHASES_CTE, _cheapest_objects_cte(""), f"SELECT {_OBJECT_ARRAY} FROM objects"
)

CHEAPEST_PURCHASES_JSON_BY_NAME = build_query(
    _PURCHASES_CTE,
    _cheapest_objects_cte("PARTITION BY customer_name"),
    f"SELECT customer_name, {_OBJECT_ARRAY} FROM objects GROUP BY customer_name",
)

CUSTOMER_PURCHASES_JSON_EXPORT = build_query(
    _PURCHASES_CTE,
    f"SELECT customer_id, {_CUSTOMER_OBJECT} AS json_text FROM purchases GROUP BY customer_id, customer_name, city",
)

CUSTOMER_PURCHASES_PAGED_EXPORT = build_query(
    _PURCHASES_CTE,
    f"""
    SELECT customer_id, page_no, {_CUSTOMER_OBJECT} AS json_text
    FROM (SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY purchase) + 999) // 1000 AS page_no
          FROM purchases)
    GROUP BY customer_id, page_no, customer_name, city""",
)

PURCHASES_SORTED_EXPORT = build_query(
    _PURCHASES_CTE,
    """SELECT row_number() OVER (ORDER BY purchase, customer_id, sales_order_id, product_id) AS sort_no, *
       FROM purchases""",
)
