"""ETL control tables: the high-water mark for fact loads and the log of completed runs.

Both are written to the same draft as the data they describe, so they always stay in sync with it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from starforge.operators.ordering import next_key
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Version

Clock = Callable[[], datetime]

HIGH_WATER_MARK = Table("high_water_mark", {"last_order_day": "date"})
RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "message": "string",
        "logged_at": "timestamp_ntz",
        "snapshot_date": "date",
        "rows_staged": "bigint",
        "rows_loaded": "bigint",
    },
    primary_key=("run_id",),
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def read_high_water_mark(version: Version) -> date | None:
    """Return the latest order date covered by previous loads, or None before the first load."""
    row = version.read(HIGH_WATER_MARK).first()
    return row.last_order_day if row else None


def write_high_water_mark(draft: Draft, last_order_day: date | None) -> None:
    draft.replace(
        HIGH_WATER_MARK,
        HIGH_WATER_MARK.literal(draft.spark, [{"last_order_day": last_order_day}]),
    )


@dataclass(frozen=True)
class Run:
    """A single job run within a draft. `run_id` is the next ID in the run log and tags the rows the run writes."""

    draft: Draft
    run_id: int
    message: str
    snapshot_date: date | None

    @classmethod
    def start(
        cls, draft: Draft, message: str, snapshot_date: date | None = None
    ) -> "Run":
        return cls(
            draft, next_key(draft.read(RUN_LOG), "run_id"), message, snapshot_date
        )

    def log(
        self, rows_staged: int, rows_loaded: int | None = None, clock: Clock = utc_now
    ) -> None:
        values = (
            self.run_id,
            self.message,
            clock(),
            self.snapshot_date,
            rows_staged,
            rows_loaded,
        )
        self.draft.append(
            RUN_LOG,
            RUN_LOG.literal(self.draft.spark, [dict(zip(RUN_LOG.columns, values))]),
        )


def read_sorted_run_log(version: Version) -> DataFrame:
    return version.read(RUN_LOG).orderBy("logged_at", "run_id")
