"""How far values lie apart within groups: weighted mean and deviation, and the exact median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles are first estimated to one part in so many of a group's rows.
ACCURACY = 10_000


def dispersion(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Per ``keys``: ``n`` rows, ``mean`` and ``sd`` of ``value`` weighted by ``weight``, and ``median``.

    The deviation is taken from the mean in a second pass, since the difference of large squares would
    lose all digits. It has no small-sample correction and is zero for a single row. The median ignores
    the weights; for an even number of rows it is the mean of the two middle values.

    No task needs all rows of a group. The first pass estimates two values that enclose the median;
    the second counts the rows below them and gathers only the different values in between, a few
    of ten thousand. ``value`` and ``weight`` must not be NULL, and weights must be positive.
    """
    x, w, near = F.col(value), F.col(weight), 2 / ACCURACY
    first = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("_total"), (F.sum(w * x) / F.sum(w)).alias("mean"),
        F.percentile_approx(x, [0.5 - near, 0.5 + near], ACCURACY).alias("_bounds"))
    low, high = F.col("_bounds")[0], F.col("_bounds")[1]
    per_value = df.select(*keys, value, weight).join(first, keys).groupBy(
        *keys, "n", "_total", "mean", F.when(x.between(low, high), x).alias("_value")).agg(
        F.sum(w * (x - F.col("mean")) * (x - F.col("mean"))).alias("_spread"),
        F.count(F.lit(1)).alias("_rows"), F.count_if(x < low).alias("_below"))
    grouped = per_value.groupBy(*keys, "n", "_total", "mean").agg(
        F.sum("_spread").alias("_spread"), F.sum("_below").alias("_below"),
        F.sort_array(F.collect_list(F.when(F.col("_value").isNotNull(), F.struct("_value", "_rows")))).alias("_middle"))

    def at(place: str) -> Column:
        """The value at a place in the group's order, counted from 0; it lies between the bounds."""
        found = F.expr(f"""aggregate(_middle, struct(_below as seen, cast(null as double) as found),
            (done, v) -> struct(done.seen + v._rows as seen,
                coalesce(done.found, if(done.seen + v._rows > {place}, v._value, null)) as found)).found""")
        enclosed = (F.col("_below") <= F.expr(place)) & found.isNotNull()
        return F.when(enclosed, found).otherwise(F.raise_error(F.lit("the median is not between its bounds")))

    return grouped.select(
        *keys, "n", "mean",
        F.when(F.col("n") == 1, 0.0).otherwise(F.sqrt(F.col("_spread") / F.col("_total"))).alias("sd"),
        ((at("(n - 1) div 2") + at("n div 2")) / 2).alias("median"))
