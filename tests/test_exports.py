"""Tests for exported files, their previews, and the reusable SQL functions."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starforge import Warehouse
from starforge.plans.exports import flat, purchases
from starforge.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, Star
from tests.builders import collect_sorted_rows

# (customer id, amount) pairs. Customers 7 and 8 share a name, and their surrogate keys sort in reverse id order.
PURCHASES = [
    (7, 1),
    (7, 1),
    (8, 1),
    (9, 2),
    (7, 3),
    *((9, amount) for amount in range(4, 60)),
]


@pytest.fixture(scope="module")
def star(spark):
    customers = [
        (100 - customer_id, customer_id, name, "Oslo")
        for customer_id, name in [(7, "Ada"), (8, "Ada"), (9, "Bo")]
    ]
    facts = [
        (order_id, 1, 100 - customer_id, 1, 1, Decimal(amount))
        for order_id, (customer_id, amount) in enumerate(PURCHASES)
    ]
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as transaction:
        for table, rows in [
            (DIM_CUSTOMER, customers),
            (DIM_PRODUCT, [(1, 1)]),
            (FACT_SALES, facts[::-1]),
        ]:
            transaction.append(
                table,
                table.literal(spark, [dict(zip(table.columns, row)) for row in rows]),
            )
    return Star(warehouse.current())


def parse_customer_purchases(text: str) -> list[tuple]:
    return [
        (entry["CustomerID"], [child["Purchase"] for child in entry["F"]])
        for entry in json.loads(text)
    ]


def read_output_lines(folder: Path) -> list[str]:
    return sorted(
        line.decode()
        for file in folder.glob("part-*")
        for line in file.read_bytes().splitlines()
    )


def test_only_adjacent_purchases_are_grouped_into_one_json_object(star):
    (text,) = purchases.cheapest_purchases_document(star, count=5).first()
    assert parse_customer_purchases(text) == [(7, [1, 1]), (8, [1]), (9, [2]), (7, [3])]
    assert collect_sorted_rows(
        purchases.cheapest_purchases(star, count=2), "customer_id", "purchase"
    ) == [(7, 1), (7, 1)]


def test_registered_functions_can_be_called_from_sql(spark, star):
    purchases.register_sql_functions(star)
    query = "SELECT cheapest_purchases(), cheapest_purchases_of('Ada'), cheapest_purchases_of('ada')"
    overall_json, ada_json, unmatched_json = spark.sql(query).first()
    assert parse_customer_purchases(overall_json)[-1] == (9, [4, 5, 6, 7, 8])
    assert (parse_customer_purchases(ada_json), unmatched_json) == (
        [(7, [1, 1]), (8, [1]), (7, [3])],
        None,
    )
    assert [
        purchases.cheapest_purchases_document(star, name).first()[0]
        for name in ("Ada", "ada")
    ] == [ada_json, None]


def test_long_purchase_lists_are_paginated(star, many_partitions):
    pages = [
        (page, *parse_customer_purchases(f"[{text}]")[0])
        for _, page, text in collect_sorted_rows(
            purchases.build_customer_pages(star, 50)
        )
    ]
    assert pages == [
        (1, 7, [1, 1, 3]),
        (1, 8, [1]),
        (1, 9, [2, *range(4, 53)]),
        (2, 9, list(range(53, 60))),
    ]


def test_sorted_export_preserves_row_order_across_files(
    star, tmp_path, many_partitions
):
    numbered_df = purchases.export_sorted_purchases(star, str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_ids = [
        order_id
        for file in files
        for order_id in pq.read_table(file)["sales_order_id"].to_pylist()
    ]
    assert len(files) > 1 and written_ids == list(range(len(PURCHASES)))
    assert collect_sorted_rows(numbered_df, "sort_no", "sales_order_id") == list(
        enumerate(written_ids, start=1)
    )


@pytest.mark.parametrize(
    "export",
    [
        flat.employee_json_export,
        flat.product_json_export,
        purchases.customer_purchases_json_export,
    ],
)
def test_json_lines_output_matches_returned_documents(
    spark, awkward_dir, tmp_path, export
):
    documents_df = export(spark, awkward_dir, str(tmp_path / "out"))
    assert (
        read_output_lines(tmp_path / "out" / "lines")
        == sorted(row.json_text for row in documents_df.collect())
        != []
    )


@pytest.mark.parametrize(
    "export, size", [(flat.employee_json_export, 10), (flat.product_json_export, 3)]
)
def test_preview_is_a_single_array_and_export_is_never_overwritten(
    spark, sample_dir, tmp_path, export, size
):
    export(spark, sample_dir, str(tmp_path))
    (preview,), documents = (
        list(map(json.loads, read_output_lines(tmp_path / subdir)))
        for subdir in ("preview", "lines")
    )
    assert len(preview) == size and all(document in documents for document in preview)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export(spark, sample_dir, str(tmp_path))
