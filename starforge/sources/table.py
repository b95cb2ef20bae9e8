"""Table definitions with explicit schemas. The library never infers a schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their SQL types, and keys.

    `foreign_keys` maps a column to the table it references, where the column has the same name. `day` is a SQL
    expression for a row's date; if set, the table is partitioned by day.
    `compression` overrides the session's Parquet codec.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    day: str | None = None
    compression: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema by column name, casting existing columns and filling the rest with null."""
        input_columns = set(df.columns)
        column_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({column_exprs[n]} AS {t}) AS `{n}`"
                for n, t in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table schema. Catalyst optimizes away joins and unions with it."""
        return self.conform(spark.range(0)).limit(0)

    def literal(
        self, spark: SparkSession, rows: Sequence[Mapping[str, Any]]
    ) -> DataFrame:
        """Create a small DataFrame from dictionaries, filling omitted columns with null."""
        unknown_columns = {name for row in rows for name in row} - set(self.columns)
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        if not rows:
            return self.empty(spark)
        arrow_table = pa.table(
            {name: [row.get(name) for row in rows] for name in self.columns}
        )
        return spark.createDataFrame(arrow_table, self.ddl)
