"""Distribute this package to the Python workers on executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from stepwell.storage.filesystem import Folder
from stepwell.storage.scratch import create_scratch_folder

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in tasks, whether or not the executors have it installed."""
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        # A package imported from an archive was already distributed through --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark))
        folder.publish("stepwell.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child("stepwell.zip"))
        _shipped_contexts.add(spark.sparkContext)
