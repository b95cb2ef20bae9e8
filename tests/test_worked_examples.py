"""Tests against hand-computed results on synthetic shop data, for jobs that are otherwise compared only with SQL."""

from datetime import date

import pytest

from starforge.operators.history import OPEN_END_DATE
from starforge.plans.catalog import standalone_jobs
from tests.builders import collect_sorted_rows, write_source

FIRST = date(2011, 5, 31)
JANUARY = date(2014, 1, 1)
FEBRUARY = date(2014, 2, 1)
PROMOTIONS = [
    "header",
    'Winter,"1,2",01/12/2013 18:00,05/01/2014 00:00',
    "Bolts,1,05/01/2014 09:00,31/01/2014 00:00",
]

# The bolt's name changes case, then it is renamed. The nut is deleted in January and reappears in February, when the
# gear is added. Ada lives in Oslo and Cy in Bergen. Bo has moved, so has two home addresses and is excluded from the
# star schema's customer dimension.
TABLES = {
    "customer_accounts": [(1, 1), (2, 2), (3, 3)],
    "persons": [
        (1, "Ada", None, "Lund"),
        (2, "Bo", "C", "Dahl"),
        (3, "Cy", None, "Eng"),
    ],
    "addresses": [(1, "1 Row", "Oslo"), (2, "2 Row", "Bergen")],
    "person_addresses": [
        (1, 1, 2, "2011-01-01"),
        (2, 1, 2, "2011-01-01"),
        (2, 2, 2, "2013-03-01"),
        (3, 2, 2, "2012-01-01"),
    ],
    "product_categories": [(1, "Parts")],
    "product_subcategories": [(1, 1, "Fasteners")],
    "product_snapshots": [
        (1, "2011-05-31", "bolt", "B", 1),
        (2, "2011-05-31", "nut", "N", 1),
        (1, "2014-01-01", "BOLT ", "B", 1),
        (1, "2014-02-01", "hex bolt", "B", 1),
        (2, "2014-02-01", "nut", "N", 1),
        (3, "2014-02-01", "gear", "G"),
    ],
    "order_headers": [
        (1, 1, "2013-12-30", True, "2014-01-02"),
        (2, 3, "2014-01-05", True, "2014-01-31 23:59"),
        (3, 1, "2014-02-10", True, "2014-05-01"),
        (4, 2, "2014-01-20", True, "2014-02-01"),
        (5, 1, "2014-01-21", False, "2014-03-01"),
    ],
    "order_details": [
        *[(1, 1, 2, "1.5")] * 2,
        (1, 2, None, "1"),
        (2, 1, 1, "10"),
        (2, 2, 5, "2"),
        (3, 1, 1, "3"),
        (3, 3, 1, "20"),
        (3, 9, 1, "7"),
        (4, 1, 1, "4"),
        (5, 1, 2, "4"),
        (9, 1, 1, "1"),
    ],
    "promotion_files": [(1, "products", "\r\n".join(PROMOTIONS).encode())],
}

EXPECTED = {
    "cdc_added_products": ("product_id snapshot_date", [(3, FEBRUARY)]),
    "cdc_deleted_products": (
        "product_name snapshot_date valid_to",
        [("nut", JANUARY, date(2013, 12, 31))],
    ),
    "cdc_changed_products": (
        "product_id snapshot_date old_name product_name",
        [
            (1, JANUARY, "bolt", "BOLT "),
            (1, FEBRUARY, "BOLT ", "hex bolt"),
            (2, FEBRUARY, None, "nut"),
        ],
    ),
    "cdc_changed_ignoring_case": (
        "snapshot_date old_name product_name",
        [(FEBRUARY, "BOLT ", "hex bolt")],
    ),
    "late_orders_missed": (
        "sales_order_id cutoff_date days_late",
        [(1, JANUARY, 3), (4, FEBRUARY, 12)],
    ),
    "fact_version_lookup": (
        "sales_order_id product_id then_valid_from current_valid_from same_version",
        [
            (1, 1, FIRST, FEBRUARY, False),
            (1, 2, FIRST, FEBRUARY, False),
            (2, 1, JANUARY, FEBRUARY, False),
            (2, 2, None, FEBRUARY, False),
            (3, 1, FEBRUARY, FEBRUARY, True),
            (3, 3, FEBRUARY, FEBRUARY, True),
            (3, 9, None, None, False),
            (4, 1, JANUARY, FEBRUARY, False),
        ],
    ),
    "customer_scd2_history": (
        "customer_name valid_from valid_to city",
        [
            ("Ada  Lund", date(2011, 1, 1), OPEN_END_DATE, "Oslo"),
            ("Bo C Dahl", date(2011, 1, 1), date(2013, 2, 28), "Oslo"),
            ("Bo C Dahl", date(2013, 3, 1), OPEN_END_DATE, "Bergen"),
            ("Cy  Eng", date(2012, 1, 1), OPEN_END_DATE, "Bergen"),
        ],
    ),
    "load_reconciliation": (
        "order_month outcome line_count units amount",
        [
            ("2013-12", "loaded", 2, 4, 6),
            ("2013-12", "null_measure", 1, 0, 0),
            ("2014-01", "loaded", 2, 6, 20),
            ("2014-01", "no_customer", 1, 1, 4),
            ("2014-01", "not_online", 1, 2, 8),
            ("2014-02", "loaded", 2, 2, 23),
            ("2014-02", "no_product", 1, 1, 7),
            ("unknown", "no_order", 1, 1, 1),
        ],
    ),
    # The bolt line in order 2 (revenue 10) matches both promotions.
    "promotion_sales": (
        "promotion_name line_count revenue units weighted_revenue",
        [("Bolts", 3, 22, 4, 17.0), ("Winter", 4, 26, 10, 21.0)],
    ),
    "sales_hierarchy_rollup": (
        "summary_level product_category product_subcategory product_id revenue units order_count buyer_count",
        [
            ("category", "NONE", None, None, 20, 1, 1, 1),
            ("category", "Parts", None, None, 29, 11, 3, 2),
            ("product", "NONE", "NONE", 3, 20, 1, 1, 1),
            ("product", "Parts", "Fasteners", 1, 19, 6, 3, 2),
            ("product", "Parts", "Fasteners", 2, 10, 5, 1, 1),
            ("subcategory", "NONE", "NONE", None, 20, 1, 1, 1),
            ("subcategory", "Parts", "Fasteners", None, 29, 11, 3, 2),
            ("total", None, None, None, 49, 12, 3, 2),
        ],
    ),
    "top_products_per_city": (
        "city city_rank product_name revenue",
        [
            ("Bergen", 1, "hex bolt", 10),
            ("Bergen", 2, "nut", 10),
            ("Oslo", 1, "gear", 20),
            ("Oslo", 2, "hex bolt", 9),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, shop_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_rows(standalone_jobs()[name](spark, shop_dir), *columns.split())
        == expected_rows
    )
