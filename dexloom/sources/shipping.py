"""Distribute this package to the executors, for jobs that run its code inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from dexloom.sources import files, scratch

_ARCHIVE = "dexloom-sources.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so that executors can import it without installing it."""
    spark_context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark_context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch.new_session_folder(spark)}/{_ARCHIVE}"
        files.save_bytes(spark, buffer.getvalue(), path)
        spark_context.addPyFile(files.qualify_path(spark, path))
