"""Distribute the library to Python workers on executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from salesloom.runtime import files
from salesloom.runtime.scratch import session_folder

_ARCHIVE = "salesloom-for-workers.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to executors, once per application.

    Call this before submitting tasks that use the library's functions.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = files.join(session_folder(spark, "code"), _ARCHIVE)
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
