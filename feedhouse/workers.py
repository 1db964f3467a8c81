"""Utilities for running Python code on Spark executors."""

import io
import threading
import weakref
import zipfile
from pathlib import Path
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

from feedhouse.scratch import new_scratch_path
from feedhouse.storage.filesystem import FileSystem

_contexts_with_library = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, whether or not it is installed on executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        fs = FileSystem(spark, zip_path)
        fs.create_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(quote(fs.qualified(zip_path), safe=":/@"))
        _contexts_with_library.add(sc)


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to the equivalent PyArrow filesystem and path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe=':/@')}"
    )
