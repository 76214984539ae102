"""The balanced world series, kept current while country accounts arrive.

A new row can change the balance: its country may join the series in all years, or leave it. Computing
the series anew would read all accounts ever loaded. Instead, sums are stored per year for every number
of rows that countries have. The series is the sums of the largest number, and a country whose number
changes takes its rows, one per year at most, from one level to another.

The stream's state holds the latest row of each year of a country. What a micro-batch changes leaves it
as rows to add and rows to withdraw, which are added up and applied to the stored sums. Amounts are
summed as decimals: unlike floating-point numbers, what was added can be withdrawn without a trace,
even if it was far larger than what remains.

Each micro-batch writes a new version of the sums and of the series from the version before. One that is
repeated after a failure starts from the same version and state, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from profitlens.functions.columns import ratio
from profitlens.operators.measures import AMOUNTS
from profitlens.plans.country_panel import (
    KEYS,
    PANEL_INPUT,
    panel_measures,
    qualifies,
    raw_country_accounts,
)
from profitlens.plans.country_rates import DEFAULT_START, SERIES_COLUMNS, converted_rows
from profitlens.sources.tables import write_table
from profitlens.streaming.versions import new_version, newest_version

#: Sums keep 18 decimals of a million dollars, and 20 digits before them.
EXACT = "decimal(38,18)"
SERIES_SCHEMA = "year int, rop double, ps double, ocr double, n_countries bigint"
ROW_FIELDS = ["loaded", "counts", *AMOUNTS]
STATE_SCHEMA = ("year array<int>, loaded array<bigint>, counts array<boolean>, "
                + ", ".join(f"{a} array<double>" for a in AMOUNTS))
CHANGE_SCHEMA = "n_rows int, year int, change int, " + ", ".join(f"{a} double" for a in AMOUNTS)
LEVEL = ["n_rows", "year"]


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one country to add to the sums (``change`` 1) and to withdraw (-1).

    A row without a year stands for the country itself. All rows go from one level to another if the
    number of rows changes; otherwise only those of changed years are exchanged. A country has few rows,
    so conversions of whole tables would take most of the time: values are read and returned as they are.
    """
    held = {}
    if state.exists:
        years, *columns = state.get
        held = dict(zip(years, zip(*columns)))
    before = {year: row for year, row in held.items() if row[1]}
    for batch in batches:
        for year, *row in zip(*(batch[c].tolist() for c in ("year", *ROW_FIELDS))):
            if year not in held or row[0] > held[year][0]:
                held[int(year)] = (int(row[0]), bool(row[1]), *(None if pd.isna(a) else float(a) for a in row[2:]))
    state.update(([int(y) for y in held], *([row[i] for row in held.values()] for i in range(len(ROW_FIELDS)))))
    after = {year: row for year, row in held.items() if row[1]}
    moved = len(before) != len(after)
    rows = [(len(rows), year, change, *row[2:]) for rows, others, change in ((before, after, -1), (after, before, 1))
            for year, row in rows.items() if moved or row != others.get(year)]
    if moved:
        rows += [(len(rows_), None, change, *[None] * len(AMOUNTS))
                 for rows_, change in ((before, -1), (after, 1)) if rows_]
    if rows:
        # As objects, years and amounts may be missing.
        yield pd.DataFrame(rows, columns=["n_rows", "year", "change", *AMOUNTS], dtype=object)


def _sums(rows: DataFrame) -> DataFrame:
    """Changes or stored sums added up per number of rows and year; what has no rows left goes.

    Only the sums themselves are brought into one partition. Merging the partitions that add them up
    would leave one task with the memory of all.
    """
    columns = [c for a in AMOUNTS for c in (a, f"no_{a}")]
    added = rows.groupBy(*LEVEL).agg(F.sum("change").alias("change"), *[F.sum(c).alias(c) for c in columns])
    return added.where(F.col("change") != 0).select(*LEVEL, "change", *[
        F.col(c).cast(EXACT if c in AMOUNTS else "bigint").alias(c) for c in columns]).repartition(1)


def _exact(changes: DataFrame) -> DataFrame:
    """Changes with signed decimal amounts, and with counts of the missing ones."""
    columns = []
    for a in AMOUNTS:
        amount = F.coalesce(F.col(a).cast(EXACT), F.lit(0).cast(EXACT))
        # A product would have fewer decimals.
        columns += [F.when(F.col("change") < 0, -amount).otherwise(amount).alias(a),
                    F.when(F.col(a).isNull(), F.col("change")).otherwise(0).cast("bigint").alias(f"no_{a}")]
    return changes.select(*LEVEL, F.col("change").cast("bigint").alias("change"), *columns)


def _series(sums: DataFrame) -> DataFrame:
    """The series of the countries with the most rows."""
    best = sums.select(F.max("n_rows")).scalar()
    kept = sums.where(F.col("n_rows") == best)
    n_countries = kept.where(F.col("year").isNull()).select("change").scalar()
    k, y, p = (F.when(F.col(f"no_{a}") == 0, F.col(a).cast("double")) for a in AMOUNTS)
    return kept.where(F.col("year").isNotNull()).select(
        "year", (100 * ratio(p, k)).alias("rop"), ratio(p, y).alias("ps"), ratio(y, k).alias("ocr"),
        n_countries.alias("n_countries"))


def start_world_series(stream: DataFrame, parities: DataFrame, path: str, checkpoint: str,
                       start: int | None = DEFAULT_START, end: int | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the balanced world series below ``path`` current with a stream of country accounts.

    Rows may arrive in any order; the latest load of each (countrycode, year) counts. After every
    micro-batch, :func:`read_world_series` returns what the batch query would for all rows so far.
    ``parities`` is the static lookup that amounts are converted by.
    """
    spark = stream.sparkSession
    accounts = raw_country_accounts(stream).select(*PANEL_INPUT).withColumns({
        "counts": F.coalesce(qualifies(), F.lit(False)), "loaded": F.unix_micros("loaded_at")})
    # Years out of range and without a parity never count, whatever is loaded for them.
    rows = converted_rows(panel_measures(accounts, ("counts", "loaded")).join(parities, KEYS), "ppp", start, end)
    changes = rows.select(*KEYS, *ROW_FIELDS).groupBy("countrycode").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, number: int) -> None:
        last = newest_version(spark, f"{path}/sums", before=number)
        added = _exact(batch)
        stored = added if last is None else spark.read.parquet(last[0]).unionByName(added)
        sums = new_version(f"{path}/sums", number)
        write_table(_sums(stored), sums)
        write_table(_series(spark.read.parquet(sums)).coalesce(1), new_version(f"{path}/series", number))

    writer = changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_world_series(spark: SparkSession, path: str) -> DataFrame:
    """The series as of the last finished micro-batch; empty before the first one."""
    newest = newest_version(spark, f"{path}/series")
    if newest is None:
        return spark.createDataFrame([], SERIES_SCHEMA)
    return spark.read.schema(SERIES_SCHEMA).parquet(newest[0]).select(*SERIES_COLUMNS)
