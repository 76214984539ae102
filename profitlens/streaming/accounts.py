"""Keeping country accounts and the country panel current while loads keep arriving.

National accounts arrive in loads; a later load may revise any earlier year. The latest row of
each (countrycode, year) is kept by a Structured Streaming aggregation whose state store holds
one row per key, checkpointed in the shared folder: a restarted query resumes from its last
committed micro-batch and never applies a load twice.

The sink is an append-only change log partitioned by micro-batch: each micro-batch appends the
rows of the keys it changed, and a key that stops qualifying (such as a revision that fails the
complete-case rule) gets an entry marking it absent. Nothing is ever overwritten or deleted. A
micro-batch that is re-run after a failure appends identical copies, which collapse when the
log is read. :func:`read_current` turns the log into the current keyed table with one partial
aggregate; :func:`compact` stores that table, so that later reads start from it.

For batch use, :func:`merge_load` applies one load to a table of current accounts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators.latest import latest_per_key
from profitlens.plans.country_panel import (
    KEYS,
    PANEL_COLUMNS,
    PANEL_INPUT,
    RAW_COLUMNS,
    attach_lookups,
    current_accounts,
    panel_measures,
    qualifies,
    raw_country_accounts,
)
from profitlens.sources.tables import write_table
from profitlens.streaming.versions import new_version, newest_version

BATCH = "_batch"
PRESENT = "_present"


def merge_load(current: DataFrame, load: DataFrame) -> DataFrame:
    """The table ``current`` after applying ``load`` as upserts keyed by (countrycode, year).

    Later ``loaded_at`` wins; exact repeats count once, so applying a load twice changes
    nothing.
    """
    rows = raw_country_accounts(current).unionByName(raw_country_accounts(load))
    return latest_per_key(rows, KEYS, "loaded_at")


def _tables(log: str) -> str:
    return f"{log.rstrip('/')}_tables"


def _newest_table(spark: SparkSession, log: str) -> tuple[str, int] | None:
    """The folder of the newest complete table of ``log``, and the last micro-batch it holds."""
    return newest_version(spark, _tables(log))


def _entries(spark: SparkSession, log: str, columns: list[str]) -> DataFrame:
    """The newest table's rows and the changes after it, as entries of the log."""
    changes = spark.read.parquet(log).select(*columns, PRESENT, BATCH)
    newest = _newest_table(spark, log)
    if newest is None:
        return changes
    path, last = newest
    table = spark.read.parquet(path).select(*columns, F.lit(True).alias(PRESENT),
                                            F.lit(last).cast("long").alias(BATCH))
    return table.union(changes.where(F.col(BATCH) > last))


def read_current(spark: SparkSession, log: str, columns: list[str]) -> DataFrame:
    """The current keyed table held by the change log at ``log``, with ``columns``."""
    latest = latest_per_key(_entries(spark, log, columns), KEYS, BATCH)
    return latest.where(F.col(PRESENT)).select(*columns)


def _last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last micro-batch that the stream with this checkpoint has finished."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def compact(spark: SparkSession, log: str, columns: list[str],
            checkpoint: str | None = None) -> str | None:
    """Store the current keyed table, one row per key, and return its folder; None without changes.

    From then on, readers take that table and only the changes after it. Each table goes to a new
    folder and counts once it is complete: until then, and if the job stops halfway, readers keep
    using the one before. Older tables and log entries stay; they may be removed when no reader
    uses them any more.

    The stream may go on meanwhile if ``checkpoint`` names its folder: a micro-batch that it hasn't
    finished, of which some files may be missing yet, is left to the next table.
    """
    # What has been finished is asked first, so that the files listed next hold all of it.
    finished = None if checkpoint is None else _last_committed(spark, checkpoint)
    entries = _entries(spark, log, columns)
    if finished is not None:
        entries = entries.where(F.col(BATCH) <= finished)
    # The number comes from the files listed above: a micro-batch that lands now isn't in the table.
    last = entries.agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    latest = latest_per_key(entries, KEYS, BATCH)
    path = new_version(_tables(log), last)
    write_table(latest.where(F.col(PRESENT)).select(*columns), path)
    return path


def _start(latest: DataFrame, log: str, checkpoint: str,
           shape: Callable[[DataFrame], DataFrame], available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        changes = shape(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        changes.write.mode("append").partitionBy(BATCH).parquet(log)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def account_stream(spark: SparkSession, source: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Country-account files arriving in folder ``source`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_account_upserts(stream: DataFrame, log: str, checkpoint: str,
                          available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Maintain at ``log`` the current country accounts: latest load per key, raw columns.

    Rows before 1950 and incomplete rows are kept: the table holds what was loaded. Read it
    with ``read_current(spark, log, RAW_COLUMNS)``.
    """
    latest = current_accounts(stream)
    return _start(latest, log, checkpoint,
                  lambda b: b.select(*RAW_COLUMNS, F.lit(True).alias(PRESENT)),
                  available_now, processing_time)


def start_country_panel(stream: DataFrame, classes: DataFrame, parities: DataFrame,
                        rates: DataFrame, log: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Maintain at ``log`` the country panel of every account row received so far.

    The lookups are static tables joined to each micro-batch's changed keys. A revision that
    fails the year floor or the complete-case rule marks its key absent, as in the batch build.
    Read it with ``read_current(spark, log, PANEL_COLUMNS)``.
    """
    latest = current_accounts(stream, PANEL_INPUT)

    def shape(batch: DataFrame) -> DataFrame:
        flagged = batch.withColumn(PRESENT, qualifies())
        rows = attach_lookups(panel_measures(flagged, (PRESENT,)), classes, parities, rates)
        return rows.select(*PANEL_COLUMNS, PRESENT)

    return _start(latest, log, checkpoint, shape, available_now, processing_time)
