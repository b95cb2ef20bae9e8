"""Helpers for writing small test tables and collecting results as plain Python values."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge import Table
from starforge.sources import shop

SOURCE_TABLES = [value for value in vars(shop).values() if isinstance(value, Table)]

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(19,4)": Decimal,
}


def write_table(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write tuples in column order to Parquet. Trailing columns may be omitted; pass dates and decimals as strings."""
    records = [
        {
            name: (
                _PARSERS[sql_type](value)
                if value is not None and sql_type in _PARSERS
                else value
            )
            for (name, sql_type), value in zip(table.columns.items(), row)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl))),
        path,
    )


def write_source(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    for table in SOURCE_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    for table in shop.CUSTOMER_TABLES:
        write_table(
            folder / f"{shop.LATER}{table.name}.parquet",
            table,
            rows_by_table.pop(shop.LATER + table.name, []),
        )
    assert not rows_by_table, f"no such source tables: {list(rows_by_table)}"
    return str(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
