"""Average growth rates and level decompositions of yearly series.

A series is the set of rows sharing the values of ``keys``, one row per year. Series are
bounded by the year span (the data grows through more series, not longer ones), so the
per-series window below holds a few dozen rows however large the input; without keys the one
series is a single window partition of that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Growth measures and the ratio each one is computed from.
GROWTH_MEASURES = {"gr_OCR": "ocr", "gr_PS": "ps", "gr_ROP": "rop"}
# Level measures and the ratio each one shows.
LEVEL_MEASURES = {"OCR": "ocr", "PS": "ps"}


def average_growth(x: Column, position: Column) -> Column:
    """Aggregate: average growth in percent of ``x`` over positions 1..n of a series.

    With three or more rows: 100 times the least-squares slope of ``ln(x)`` on position, over
    the positive values (gaps between years are closed up, NULLs keep their position); NULL if
    any value is zero or fewer than two are usable. With two rows: ``100*(x2 - x1)/|x1|``.
    With one row: NULL. The result is a log rate: 100, 110, 121 gives 9.531018.
    """
    n = F.count(F.lit(1))
    positive = F.when(x > 0, x)
    has_zero = F.coalesce(F.max(x == 0), F.lit(False))
    log_slope = F.when(~has_zero & (F.count(positive) >= 2),
                       100 * F.regr_slope(F.ln(positive), position.cast("double")))
    first = F.max(F.when(position == 1, x))
    second = F.max(F.when(position == 2, x))
    two_point = 100 * F.try_divide(second - first, F.abs(first))
    return F.when(n >= 3, log_slope).when(n == 2, two_point)


def with_positions(series: DataFrame, keys: list[str], period: str = "year",
                   name: str = "_position") -> DataFrame:
    """Number each series' rows 1..n in period order."""
    w = Window.partitionBy(*keys).orderBy(period)
    return series.withColumn(name, F.row_number().over(w))


def growth_decomposition(series: DataFrame, keys: list[str], measures=GROWTH_MEASURES,
                         period: str = "year", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per series: one row per growth measure with ``value, first_year, last_year``.

    ``first_year`` and ``last_year`` are the span present in the series. For positive series
    of three or more years, ``gr_ROP = gr_PS + gr_OCR``. Columns in ``carry`` are labels that
    are constant within a series (such as a country's name); they are kept after the keys.
    """
    positioned = with_positions(series, keys, period)
    pos = F.col("_position")
    per_series = positioned.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in carry],
        *[average_growth(F.col(col), pos).alias(name) for name, col in measures.items()],
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in measures]
    )
    return per_series.select(*keys, *carry, F.inline(rows), "first_year", "last_year")


def level_decomposition(series: DataFrame, keys: list[str], measures=LEVEL_MEASURES,
                        period: str = "year") -> DataFrame:
    """Long form ``keys, period, measure, value``: one row per input row and measure.

    NULL values stay as rows. The reshaping is local to each row: no shuffle.
    """
    rows = F.array(
        *[F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("value"))
          for name, col in measures.items()]
    )
    return series.select(*keys, period, F.inline(rows))


def order_series(series: DataFrame, keys: list[str], period: str = "year") -> DataFrame:
    """Rows sorted by ``keys`` and ascending period, as a chart or download presents them.

    Spark sorts by range partitioning, so the sort is distributed; only the rows' final order,
    not their values, changes.
    """
    return series.orderBy(*keys, period)
