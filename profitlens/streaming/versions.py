"""Tables that are replaced as a whole: each version is a new folder, and the newest complete one counts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_version(folder: str, number: int) -> str:
    """Where to write version ``number``. A repeated attempt gets another folder of the same number."""
    return f"{folder}/{number:020d}-{uuid.uuid4().hex}"


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> tuple[str, int] | None:
    """Folder and number of the newest complete version, below ``before`` if given; None without any."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    names = sorted((status.getPath().getName() for status in files.listStatus(root)), reverse=True)
    for name in names:
        number = int(name.split("-")[0])
        if (before is None or number < before) and files.exists(
                spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}", number
    return None
