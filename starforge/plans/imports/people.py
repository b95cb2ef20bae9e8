"""Ingestion of person records from JSON files.

Every job takes `files`: a folder path, or a DataFrame with one row per file and the columns `file_id`,
`file_name` and `file_text`. Files are parsed in parallel, each by the task that reads it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.json_text import BYTE_ORDER_MARK
from starforge.operators.constraints import run_checks
from starforge.operators.documents import (
    Field,
    field_columns,
    shred_json,
    shred_nested_json,
    with_parsed_json,
)
from starforge.operators.rows import first_matching_reason
from starforge.sources import statements
from starforge.sources.files import read_whole_files
from starforge.sources.scratch import materialize
from starforge.sources.shop import PEOPLE_FILES, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

PERSON_FIELDS = (
    Field("person_name", "Name", "char(15)"),
    Field("money_in_bank", "Money_In_Bank", "double"),
    Field("job_title", "JobTitle", "varchar(100)"),
    Field("birth_date", "BirthDate", "date"),
    Field("marital_status", "MaritalStatus", "char(1)"),
)
EMPLOYEE_FIELDS = (
    Field("job_title", "JobTitle"),
    Field("birth_date", "BirthDate", "date"),
    Field("marital_status", "MaritalStatus"),
)
PARENT_FIELDS = (Field("parent_name", "Name"),)
CHILD_FIELDS = (
    Field("child_name", "Name"),
    Field("age", "Age", "int"),
    Field("hobby", "Hobby"),
)

_ELEMENT_KEY_COLUMNS = {"file_id": "bigint", "element_no": "int"}
_REJECTED_FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "file_text": "string",
    "reason": "string",
}

PEOPLE = Table("people", {**_ELEMENT_KEY_COLUMNS, **field_columns(PERSON_FIELDS)})
CHILDREN = Table(
    "children",
    {
        **_ELEMENT_KEY_COLUMNS,
        "child_no": "int",
        **field_columns(PARENT_FIELDS + CHILD_FIELDS),
    },
)
QUARANTINE_PEOPLE = Table("quarantine_people", _REJECTED_FILE_COLUMNS)
QUARANTINE_EMPLOYEES = Table("quarantine_employees", _REJECTED_FILE_COLUMNS)


def _read_file_rows(spark: SparkSession, files: DataFrame | str) -> DataFrame:
    files_df = files if isinstance(files, DataFrame) else read_whole_files(spark, files)
    return files_df.select("file_id", "file_name", "file_text")


def import_people(
    files: DataFrame | str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Append people from files not yet loaded, defaulting a missing balance to 0, and return the table.

    Any validation error quarantines the whole file, or fails the import in `strict` mode. A quarantined file is
    retried on each delivery, so it loads once it has been fixed.
    """
    with warehouse.load() as draft:
        loaded_file_ids = draft.read(PEOPLE).select("file_id").distinct()
        new_files = _read_file_rows(warehouse.spark, files).join(
            loaded_file_ids, "file_id", "left_anti"
        )
        statements.delete_by_keys(draft, QUARANTINE_PEOPLE, new_files.select("file_id"))
        people = shred_json(new_files, "file_text", PERSON_FIELDS).fillna(
            0.0, "money_in_bank"
        )
        rejected = draft.append_or_quarantine(PEOPLE, QUARANTINE_PEOPLE, people)
        if strict:
            run_checks({"people.valid_files": rejected}).require()
    return warehouse.read(PEOPLE)


def import_employees(
    files: DataFrame | str,
    warehouse: Warehouse,
    root: str = "persons",
    fields: Sequence[Field] = EMPLOYEE_FIELDS,
) -> DataFrame:
    """Overwrite the `employees` table from the arrays under the `root` key and return it. Quarantine other files."""
    employees_table = Table(
        "employees", {**_ELEMENT_KEY_COLUMNS, **field_columns(fields)}
    )
    with warehouse.load() as draft:
        draft.create(employees_table, QUARANTINE_EMPLOYEES)
        employees_df = shred_json(
            _read_file_rows(warehouse.spark, files), "file_text", fields, root
        )
        draft.append_or_quarantine(employees_table, QUARANTINE_EMPLOYEES, employees_df)
    return warehouse.read(employees_table)


def import_children(files: DataFrame | str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `children` table and return it. Rows reference their parent by `file_id` and `element_no`."""
    files_df = _read_file_rows(warehouse.spark, files)
    with warehouse.load() as draft:
        draft.replace(
            CHILDREN,
            shred_nested_json(
                files_df, "file_text", PARENT_FIELDS, "Children", CHILD_FIELDS
            ),
        )
    return warehouse.read(CHILDREN)


def stage_files(
    spark: SparkSession, files: DataFrame | str, view_name: str = "staged_json_files"
) -> DataFrame:
    """Materialize the raw file contents as a temp view that `spark.sql` can query for the rest of the session."""
    materialize(_read_file_rows(spark, files), view_name).createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


def describe_files(files: DataFrame) -> DataFrame:
    """Profile each file: character count, checksum, byte-order mark and top-level JSON structure."""
    document = F.col("document")
    element_count = F.array_size(document.try_cast("array<variant>"))
    shape = first_matching_reason(
        {
            "missing": F.isnull("file_text"),
            "invalid": document.isNull(),
            "array": element_count.isNotNull(),
            "object": document.try_cast("map<string, variant>").isNotNull(),
            "scalar": F.lit(True),
        }
    )
    return with_parsed_json(files, "file_text").select(
        "file_id",
        F.length("file_text").cast("bigint").alias("char_count"),
        F.sha2("file_text", 256).alias("text_sha256"),
        F.col("file_text")
        .startswith(BYTE_ORDER_MARK)
        .eqNullSafe(True)
        .alias("has_bom"),
        F.coalesce("large.shape", shape).alias("shape"),
        F.coalesce("large.length", element_count).alias("element_count"),
    )


def people_json_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import people from landed files with a top-level JSON array into typed and fixed-width columns."""
    return import_people(
        Source(spark, source_dir).read_for_parsing(PEOPLE_FILES),
        Warehouse.scratch(spark),
    )


def wrapped_json_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import employees from landed files with an array under the `persons` root key."""
    return import_employees(
        Source(spark, source_dir).read_for_parsing(PEOPLE_FILES),
        Warehouse.scratch(spark),
    )


def people_children_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import nested child records from landed files, each with its parent's position and name."""
    return import_children(
        Source(spark, source_dir).read_for_parsing(PEOPLE_FILES),
        Warehouse.scratch(spark),
    )


def json_file_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the landed files in a temp view and profile them before any JSON is shredded."""
    return describe_files(
        stage_files(spark, Source(spark, source_dir).read_for_parsing(PEOPLE_FILES))
    )
