"""Tables that live only as long as the computation that needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from profitlens.config import new_output_dir
from profitlens.sources.tables import write_and_read_back


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator:
    """A function that stores a DataFrame and returns the stored one.

    Tables go to a fresh folder on the cluster's shared storage, where a lost executor takes
    nothing with it, and are removed at the end. Parquet takes a fraction of a checkpoint's space.
    """
    folder, numbers = new_output_dir(spark, name), count()

    def store(df: DataFrame) -> DataFrame:
        return write_and_read_back(spark, df, f"{folder}/{next(numbers)}")

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
