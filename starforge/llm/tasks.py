"""Running NumPy code in Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.llm.arrays import lengths_to_offsets, iter_bounded_slices
from starforge.session import apply_job_settings
from starforge.shipping import ship_package
from starforge.sources.scratch import materialize

Columns = dict[str, Any]

# Word arrays take some twenty times the bytes of their text, and stay in the processor's cache at this size.
CHUNK_BYTES = 1 << 20
# A row counts as this many bytes more than its text, which bounds the rows in a chunk of short texts.
_ROW_BYTES = 128

_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    apply_job_settings(apply_job_settings(spark), _BATCH_SETTINGS)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the batches of each partition into batches of the columns in `schema`."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in function(batches)
        )

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the batches of each value of `key`, which arrive one at a time, into batches of `schema`."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def run(
        group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in function(group[0].as_py(), batches)
        )

    run.__name__ = function.__name__
    return rows.groupBy(key).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the rows of both sides that agree in `keys` into batches of `schema`. Both must be of bounded size."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)

    def run(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in function(ours, theirs)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    run.__name__ = function.__name__
    # Naming the columns anew lets Spark tell the sides apart when both derive from one DataFrame.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of up to `size` bytes of `text`. A longer text is a chunk by itself."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        offsets = lengths_to_offsets(
            pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES
        )
        chunks = [
            rows.slice(first, end - first)
            for first, end in iter_bounded_slices(offsets, size)
        ]
        yield from chunks[:-1]
        unfinished = chunks[-1] if chunks else None
    if unfinished is not None:
        yield unfinished


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each chunk of texts into columns of `schema`, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(function, iter_text_chunks(batches, size))

    run.__name__ = function.__name__
    return map_partitions(rows, run, schema)


def materialize_step(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a step in shared storage, and have Spark free the step's shuffle files at once."""
    conf = rows.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
