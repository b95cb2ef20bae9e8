"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet, so they outlive any executor.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.folder import Folder

_roots: dict[str, tuple[Folder, str]] = {}
_roots_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch space."""
    with _roots_lock:
        shared_dir = shared_folder(spark)
        if shared_dir not in _roots:
            folder = Folder(spark, shared_dir)
            _roots[shared_dir] = (folder, folder.new_subfolder("starforge-"))
        folder, root = _roots[shared_dir]
    return f"{folder.path}/{root}/{label}-{uuid.uuid4().hex}"


def release_scratch() -> None:
    """Remove this run's scratch space. DataFrames that read from it can't be used afterwards."""
    with _roots_lock:
        while _roots:
            _, (folder, root) = _roots.popitem()
            folder.remove(root)


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to scratch space and reading it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
