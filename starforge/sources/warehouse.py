"""A warehouse of Parquet tables with atomic loads.

Spark writes every result to a new directory under `tables/`. A numbered JSON manifest under `versions/`
lists the directories that make up each table. A load writes and validates its data before committing the
next manifest, so readers never see a partial load and an interrupted load can safely be rerun.

Only one job may write to a warehouse at a time. Files from earlier versions are never deleted.
"""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import apply_job_settings
from starforge.sources.folder import Folder
from starforge.sources.scratch import scratch_path
from starforge.sources.table import Table

Transform = Callable[[DataFrame], DataFrame]
# The `yyyy-MM-dd` partitions to select from a day-partitioned table, or None for the whole table.
PartitionDays = Collection[str] | None

_DAY_PARTITION_COLUMN = "stored_day"


class Version:
    """A snapshot of all tables as of one commit. `progress` holds the state that jobs need to resume."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        latest_file = self._folder.last_match("versions/*.json")
        manifest = (
            json.loads(self._folder.read_text(f"versions/{latest_file}"))
            if latest_file
            else {}
        )
        self.number: int = manifest.get("number", 0)
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    @property
    def tables(self) -> list[Table]:
        return [
            Table(
                name,
                entry["columns"],
                day=entry.get("day"),
                compression=entry.get("compression"),
            )
            for name, entry in sorted(self._tables.items())
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def has_files(self, table: Table, days: PartitionDays = None) -> bool:
        return bool(self._paths_of(table, days))

    def read(self, table: Table, days: PartitionDays = None) -> DataFrame:
        """Read the table (empty if never written). Partitions outside `days` are pruned before file listing."""
        return self._read_paths(table, self._paths_of(table, days))

    def _paths_of(self, table: Table, days: PartitionDays) -> list[str]:
        paths = self._tables[table.name]["paths"] if self.has(table) else []
        partition_dirs = {f"{_DAY_PARTITION_COLUMN}={day}" for day in days or ()}
        return [
            path
            for path in paths
            if days is None or partition_dirs.intersection(path.split("/"))
        ]

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        # Data directories are immutable, so reuse the scan to avoid listing the same paths again.
        cache_key = (table.ddl, *paths)
        if cache_key not in self._scans:
            locations = (f"{self._folder.path}/{path}" for path in paths)
            self._scans[cache_key] = self.spark.read.schema(table.ddl).parquet(
                *locations
            )
        return self._scans[cache_key]


class Draft(Version):
    """The uncommitted next version. A load reads its own writes, which are invisible to other readers."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._unchanged = self._listing()

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, replacing any existing ones."""
        for table in tables:
            self._tables[table.name] = _build_manifest_entry(table, [])

    def drop(self, *tables: Table) -> None:
        for table in tables:
            self._tables.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may derive from the table's current rows."""
        return self._write(table, df, kept=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df`, matching columns by name, and read back only the appended rows."""
        return self._write(table, df)

    def _write(
        self, table: Table, df: DataFrame, kept: list[str] | None = None
    ) -> DataFrame:
        """Write a new directory, then add it to the manifest. If given, `kept` lists the existing paths to retain."""
        path = self._folder.new_subfolder(f"tables/{table.name}/")
        df = table.conform(df)
        location = f"{self._folder.path}/{path}"
        new_paths = [path]
        if table.day:
            partitioned_df = df.withColumn(
                _DAY_PARTITION_COLUMN, F.expr(table.day)
            ).hint("rebalance", _DAY_PARTITION_COLUMN)
            partitioned_df.write.parquet(
                location,
                partitionBy=_DAY_PARTITION_COLUMN,
                compression=table.compression,
            )
            new_paths = [
                f"{path}/{name}"
                for name in self._folder.names_in(path)
                if name.startswith(_DAY_PARTITION_COLUMN)
            ]
        else:
            df.write.parquet(location, compression=table.compression)
        if kept is not None:
            self._tables[table.name] = _build_manifest_entry(table, kept)
        self._paths(table).extend(new_paths)
        return self._read_paths(table, new_paths)

    def append_or_quarantine(
        self, table: Table, quarantine: Table, df: DataFrame
    ) -> DataFrame:
        """Append rows with a non-null `reason` to `quarantine` and the rest to `table`, in a single pass.

        Returns the newly quarantined rows.
        """
        combined_table = Table(table.name, {**quarantine.columns, **table.columns})
        quarantine_only_columns = [
            name for name in quarantine.columns if name not in table.columns
        ]
        flagged_df = combined_table.conform(df).selectExpr(
            *table.columns,
            *(
                f"if(reason IS NULL, NULL, `{name}`) AS `{name}`"
                for name in quarantine_only_columns
            ),
            "reason IS NOT NULL AS rejected",
        )
        path = self._folder.new_subfolder(f"tables/{table.name}/")
        flagged_df.write.partitionBy("rejected").parquet(f"{self._folder.path}/{path}")

        def get_partition_paths(partition: str) -> list[str]:
            return (
                [f"{path}/{partition}"]
                if self._folder.exists(f"{path}/{partition}")
                else []
            )

        rejected_paths = get_partition_paths("rejected=true")
        self._paths(table).extend(get_partition_paths("rejected=false"))
        self._paths(quarantine).extend(rejected_paths)
        return self._read_paths(quarantine, rejected_paths)

    def rewrite(
        self, table: Table, find: Transform, edit: Transform, days: PartitionDays = None
    ) -> int:
        """Rewrite the files containing rows matched by `find` (copy-on-write) and return the matched row count.

        `edit` receives all rows in those files and returns their replacements. Other files are untouched.
        """
        if not self.has_files(table, days):
            return 0
        existing_df = self.read(table, days).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        match_counts = {
            _relative(file): count
            for file, count in find(existing_df).groupBy("_file").count().collect()
        }
        if match_counts:
            # Replace each affected directory in the manifest with the paths of its remaining files.
            paths = set(self._paths(table))
            affected_dirs = paths & {dirname(file) for file in match_counts}
            paths.update(
                map(
                    _relative,
                    self._read_paths(table, sorted(affected_dirs)).inputFiles(),
                )
            )
            self._write(
                table,
                edit(self._read_paths(table, sorted(match_counts))),
                kept=sorted(paths - affected_dirs - set(match_counts)),
            )
        return sum(match_counts.values())

    def _paths(self, table: Table) -> list[str]:
        return self._tables.setdefault(table.name, _build_manifest_entry(table, []))[
            "paths"
        ]

    def _listing(self) -> str:
        return json.dumps(
            {
                "number": self.number + 1,
                "progress": self.progress,
                "tables": self._tables,
            }
        )

    def publish(self) -> None:
        """Commit the draft and delete directories it wrote but no longer references, such as staging tables."""
        if self._listing() != self._unchanged:
            try:
                self._folder.create_file(
                    f"versions/{self.number + 1:012d}.json", self._listing().encode()
                )
            except FileExistsError as conflict:
                self.discard()
                raise RuntimeError(
                    "Another job changed the warehouse meanwhile; run again."
                ) from conflict
        referenced_dirs = {
            "/".join(path.split("/")[:3])
            for entry in self._tables.values()
            for path in entry["paths"]
        }
        for path in self._folder.own_subfolders - referenced_dirs:
            self._folder.remove(path)

    def discard(self) -> None:
        """Roll back the draft by deleting everything it wrote."""
        for path in self._folder.own_subfolders:
            self._folder.remove(path)


def _build_manifest_entry(table: Table, paths: list[str]) -> dict[str, Any]:
    return {
        "columns": dict(table.columns),
        "day": table.day,
        "compression": table.compression,
        "paths": paths,
    }


def _relative(file_uri: str) -> str:
    """The path of a table's file below the warehouse's location."""
    return file_uri[file_uri.rindex("/tables/") + 1 :]


class Warehouse:
    """The tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = apply_job_settings(spark)
        self.location = str(location).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in this run's scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def current(self) -> Version:
        """Return the latest version. Reads from one version are consistent, even during a concurrent load."""
        return Version(self.spark, self.location)

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def load(self) -> Iterator[Draft]:
        """Yield a draft that is committed if the block succeeds and rolled back if it raises."""
        draft = Draft(self.spark, self.location)
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        draft.publish()

    def create_views(self) -> None:
        """Register each table as a session-scoped temporary view with the same name."""
        version = self.current()
        for table in version.tables:
            version.read(table).createOrReplaceTempView(table.name)
