"""Flat JSON exports: one object per row, written as JSON Lines. A single JSON array is used only for previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.json_text import json_struct, render_json
from starforge.operators.history import new_versions
from starforge.plans import extracts
from starforge.plans.model import HISTORY_START, NO_CATEGORY, PRODUCT
from starforge.sources.files import export_json
from starforge.sources.shop import PERSONS, Source

# JSON keys mapped to their source columns, in output order.
EMPLOYEE_JSON_FIELDS = {
    "JobTitle": "employment.job_title",
    "BirthDate": "employment.birth_date",
    "MaritalStatus": "employment.marital_status",
}
PRODUCT_JSON_FIELDS = {
    "P_ID": "product_key",
    "ProductID": "product_id",
    "ProductName": "product_name",
    "ProductNumber": "product_number",
    "ProductCategory": "product_category",
    "ProductSubCategory": "product_subcategory",
}


def build_employee_documents(persons: DataFrame) -> DataFrame:
    employees = persons.filter(F.isnotnull("employment"))
    return employees.select(
        "person_id", render_json(json_struct(EMPLOYEE_JSON_FIELDS)).alias("json_text")
    )


def build_product_documents(dim_product: DataFrame) -> DataFrame:
    """Build a JSON object for each product dimension row that has a category."""
    categorised = dim_product.filter(F.col("product_category") != NO_CATEGORY)
    return categorised.select(
        "product_id", render_json(json_struct(PRODUCT_JSON_FIELDS)).alias("json_text")
    )


def employee_json_export(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each employee's job title, birth date and marital status to `folder` as JSON and return the documents."""
    return export_json(
        build_employee_documents(Source(spark, source_dir).read(PERSONS)),
        folder,
        preview=10,
    )


def product_json_export(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export current products that have a category to `folder` as JSON and return the documents."""
    source = Source(spark, source_dir)
    dim_product = new_versions(
        extracts.products(source, source.latest_snapshot()), PRODUCT, HISTORY_START
    )
    return export_json(build_product_documents(dim_product), folder, preview=3)
