"""The world series kept by a stream, against the batch query after every micro-batch."""

from __future__ import annotations

import datetime
import random

import pandas as pd
from pyspark.sql import functions as F

from profitlens.plans import inputs
from profitlens.plans.country_rates import global_rate_balanced
from profitlens.sources import lookups
from profitlens.streaming.accounts import account_stream
from profitlens.streaming.world_series import (
    CHANGE_SCHEMA,
    _changes,
    _exact,
    _sums,
    read_world_series,
    start_world_series,
)
from tests import builders as b
from tests.compare import assert_same_rows
from tests.test_plans import plan_text


def follow(spark, accounts, lookup, parts: list, folder) -> None:
    """Stream ``parts`` of the accounts one after the other, each by a restarted query."""
    classes, parities, rates = lookup
    seen = None
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/input")
        seen = part if seen is None else seen.union(part)
        start_world_series(account_stream(spark, f"{folder}/input", accounts.schema), parities, f"{folder}/world",
                           f"{folder}/checkpoint").awaitTermination()
        want = global_rate_balanced(inputs.country_panel(seen, classes, parities, rates))
        got = read_world_series(spark, f"{folder}/world")
        assert got.columns == want.columns
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_series_equals_the_batch_query_after_every_batch(spark, odd, tmp_path):
    accounts, *lookup = inputs.country_inputs(spark, odd)
    assert read_world_series(spark, f"{tmp_path}/world").collect() == []
    # In any order, with some rows arriving again in a later part.
    part = F.pmod(F.xxhash64("countrycode", "year", "loaded_at"), F.lit(4))
    parts = [accounts.where(part == k) for k in range(4)]
    follow(spark, accounts, lookup, [*parts, parts[1]], tmp_path)


def test_revisions_withdraw_and_giants_leave_no_trace(spark, tmp_path):
    rng = random.Random(6)
    codes = ["tiny", "small", "giant", "zero"]
    lookup = (lookups.income_classes(b.classes(spark, [])),
              lookups.parities(b.rates(spark, [(c, y, 0.0 if c == "zero" and y == 2001 else 2.0)
                                               for c in codes for y in range(2000, 2004)])),
              lookups.exchange_rates(b.rates(spark, [], "EXCH")))
    size = {"tiny": 1e-2, "small": 1.0, "giant": 1e17, "zero": 5.0}
    day = datetime.timedelta(days=1)

    def load(code, year, moment, share=0.4):
        return code, year, share, 0.05, size[code] * rng.uniform(2, 3), size[code], b.LOADED + moment * day

    first = [load(c, y, 0) for c in codes for y in range(2000, 2003)]
    batches = [
        first,
        [load("giant", 2001, 1, None)],                            # incomplete: the giant leaves all years
        [load("zero", 2000, 1, None), load("tiny", 2003, 1)],      # one more year: only the tiny one stays
        [load("tiny", 2003, 2, None), load("giant", 2001, 0.5)],   # withdrawn; an older load changes nothing
        [load("giant", 2001, 3), first[0]],
        [load(c, y, 9, None) for c in codes for y in range(2000, 2004)],  # nothing is left
        [load("small", 1940, 9), load("small", 2002, 10)],
    ]
    accounts = b.accounts(spark, [])
    follow(spark, accounts, lookup, [b.accounts(spark, rows) for rows in batches], tmp_path)


def test_sums_are_added_up_in_many_tasks(spark):
    sums = _sums(_exact(spark.createDataFrame([(3, 2000, 1, 1.0, 2.0, 3.0)], CHANGE_SCHEMA)))
    assert sums.rdd.getNumPartitions() == 1
    # One task that merged the adding partitions would hold the memory of all of them.
    text = plan_text(sums)
    assert "Coalesce" not in text and "SinglePartition" in text


class Held:
    """The state of one country, as far as the function that keeps it uses it."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_changes_of_a_country_are_returned_without_conversions():
    """Converting the few rows of each country, one table after the other, took most of the stream's time."""
    columns, state = ["year", "loaded", "counts", "capital", "output", "profit"], Held()

    def changes(*rows: tuple) -> list[tuple]:
        found = [*_changes(("AAA",), iter([pd.DataFrame(rows, columns=columns)]), state)]
        assert all(kind == object for table in found for kind in table.dtypes)
        return [row for table in found for row in table.itertuples(index=False, name=None)]

    nan = float("nan")
    assert changes((2000, 5, True, 1.0, nan, 3.0), (2001, 5, False, 9.0, 9.0, 9.0), (2000, 5, True, 7.0, 7.0, 7.0)) == [
        (1, 2000, 1, 1.0, None, 3.0), (1, None, 1, None, None, None)]
    assert changes((2000, 4, True, 8.0, 8.0, 8.0), (2001, 5, True, 9.0, 9.0, 9.0)) == []
    assert changes((2000, 6, True, 2.0, 2.0, nan)) == [(1, 2000, -1, 1.0, None, 3.0), (1, 2000, 1, 2.0, 2.0, None)]
    assert changes((2000, 7, False, nan, nan, nan)) == [(1, 2000, -1, 2.0, 2.0, None), (1, None, -1, None, None, None)]
