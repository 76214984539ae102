"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows are drawn by a hash in so many steps.
STEPS = 1 << 30
#: Most classes whose sizes are sent to every task; with more of them, the rows are shuffled by class.
_SENT = 100_000


def per_class(rows: DataFrame, key: str, label: str, expected: int) -> DataFrame:
    """About ``expected`` rows of every value of ``label``, or all rows of a smaller class.

    Rows are picked by a hash of ``key``, so the same rows come back however the table is split.
    Rows without a label are left out.
    """
    shares = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).agg(
        F.floor(F.lit(float(STEPS * expected)) / F.count("*")).alias("_below")).checkpoint()
    if shares.count() <= _SENT:
        shares = F.broadcast(shares)
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(STEPS))
    return rows.join(shares, F.col(label) == F.col("_label")).where(draw < F.col("_below")).select(rows.columns)
