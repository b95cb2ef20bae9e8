"""Distribute this package to the executors for the few steps that run Python there."""

import io
import threading
import weakref
import zipfile
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starforge.sources.folder import Folder
from starforge.sources.scratch import shared_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per SparkContext. The archive stays in the shared folder for executors that start later."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = Folder(spark, shared_folder(spark))
            archive_path = (
                f"{folder.new_subfolder('starforge-code-')}/starforge-code.zip"
            )
            folder.create_file(archive_path, _zip_package())
            spark.sparkContext.addPyFile(
                f"{folder.uri.removeprefix('file:')}/{archive_path}"
            )
            _shipped_contexts.add(spark.sparkContext)
