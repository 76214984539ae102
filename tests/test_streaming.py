"""Stream jobs on load files written by the test: revisions, late rows and restarts."""

from __future__ import annotations

import datetime
import os
import time

from profitlens.plans.country_panel import PANEL_COLUMNS, RAW_COLUMNS
from profitlens.sources import lookups
from profitlens.streaming import accounts
from profitlens.streaming.accounts import (
    account_stream,
    compact,
    read_current,
    start_account_upserts,
    start_country_panel,
)
from tests import builders as b

DAY = datetime.timedelta(days=1)


def publish(spark, rows, folder, name, stamp):
    """Write one load as a single Parquet file named ``name`` with modification time ``stamp``."""
    scratch = os.path.join(folder, "_scratch", name)
    b.accounts(spark, rows).coalesce(1).write.parquet(scratch)
    part = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
    target = os.path.join(folder, "input", f"{name}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(os.path.join(scratch, part), target)
    os.utime(target, (stamp, stamp))
    return os.path.join(folder, "input")


def run(start, spark, source):
    query = start(account_stream(spark, source, b.accounts(spark, []).schema, 1))
    query.awaitTermination()


def test_revisions_late_rows_and_restart(spark, tmp_path):
    t0 = b.LOADED
    now = int(time.time()) - 100
    first = [("A", 2000, 0.5, 0.1, 100.0, 50.0, t0), ("A", 2001, 0.5, 0.1, 110.0, 55.0, t0),
             ("B", 2000, 0.6, 0.1, 200.0, 80.0, t0), ("B", 2000, 0.6, 0.1, 200.0, 80.0, t0)]
    # A later load revises A 2000, makes B 2000 incomplete and adds a late row for 1999.
    second = [("A", 2000, 0.4, 0.1, 120.0, 60.0, t0 + DAY), ("B", 2000, None, 0.1, 200.0, 80.0,
              t0 + DAY), ("A", 1999, 0.5, 0.1, 90.0, 45.0, t0 + 2 * DAY)]
    folder = str(tmp_path)
    classes = lookups.income_classes(b.classes(spark, [("A", "G1"), ("B", "G2")]))
    ppp = lookups.parities(b.rates(spark, [("A", 2000, 1.0)]))
    xr = lookups.exchange_rates(b.rates(spark, [("A", 2000, 2.0)], "EXCH"))
    table, panel = os.path.join(folder, "table"), os.path.join(folder, "panel")

    def upserts(stream):
        return start_account_upserts(stream, table, os.path.join(folder, "ck_table"))

    def panels(stream):
        return start_country_panel(stream, classes, ppp, xr, panel, os.path.join(folder, "ck_panel"))

    source = publish(spark, first, folder, "load-0", now)
    run(upserts, spark, source)
    run(panels, spark, source)
    assert read_current(spark, table, RAW_COLUMNS).count() == 3
    source = publish(spark, second, folder, "load-1", now + 1)
    for _ in range(2):  # the second pass finds nothing new and must change nothing
        run(upserts, spark, source)
        run(panels, spark, source)
        current = {(r["countrycode"], r["year"]): r
                   for r in read_current(spark, table, RAW_COLUMNS).collect()}
        assert set(current) == {("A", 1999), ("A", 2000), ("A", 2001), ("B", 2000)}
        assert current[("A", 2000)]["Knatcur"] == 120.0
        assert current[("B", 2000)]["LabShare"] is None
        rows = read_current(spark, panel, PANEL_COLUMNS)
        assert rows.columns == PANEL_COLUMNS
        got = {(r["countrycode"], r["year"]): r for r in rows.collect()}
        assert set(got) == {("A", 1999), ("A", 2000), ("A", 2001)}
        assert got[("A", 2000)]["capital"] == 120.0 and got[("A", 2000)]["xr"] == 2.0
    assert read_current(spark, table, RAW_COLUMNS).columns == RAW_COLUMNS


def test_compaction_keeps_one_row_per_key_and_survives_a_stop(spark, tmp_path):
    log = str(tmp_path / "log")
    columns = ["countrycode", "year", "pop"]

    def change(batch, *rows):
        spark.createDataFrame([(*r, batch) for r in rows],
                              "countrycode string, year int, pop double, _present boolean, _batch long"
                              ).write.mode("append").partitionBy("_batch").parquet(log)

    def current():
        return sorted(map(tuple, read_current(spark, log, columns).collect()))

    change(0, ("A", 2000, 1.0, True), ("B", 2000, 2.0, True), ("C", 2000, 3.0, True))
    change(1, ("A", 2000, 1.5, True), ("B", 2000, 2.0, False))
    want = [("A", 2000, 1.5), ("C", 2000, 3.0)]
    assert current() == want
    stored = spark.read.parquet(compact(spark, log, columns))
    assert sorted(map(tuple, stored.collect())) == want and current() == want
    change(1, ("A", 2000, 1.5, True))  # a micro-batch that is run again
    change(2, ("B", 2000, 9.0, True), ("C", 2000, 3.0, False))
    want = [("A", 2000, 1.5), ("B", 2000, 9.0)]
    assert current() == want
    # A compaction that stopped halfway leaves a folder without its mark of success.
    (tmp_path / "log_tables" / f"{2:020d}-half").mkdir()
    assert current() == want
    assert spark.read.parquet(compact(spark, log, columns)).count() == 2 and current() == want


def test_compaction_loses_no_batch_that_lands_meanwhile(spark, tmp_path, monkeypatch):
    log, checkpoint = str(tmp_path / "log"), tmp_path / "checkpoint"
    columns = ["countrycode", "year", "pop"]

    def change(batch, code):
        spark.createDataFrame([(code, 2000, 1.0, True, batch)],
                              "countrycode string, year int, pop double, _present boolean, _batch long"
                              ).write.mode("append").partitionBy("_batch").parquet(log)

    def codes():
        return sorted(r["countrycode"] for r in read_current(spark, log, columns).collect())

    newest_table = accounts._newest_table
    arriving = iter([(1, "B"), (2, "C"), (3, "D")])

    def while_listing(*args):
        """A micro-batch lands after the log has been listed."""
        batch = next(arriving, None)
        if batch:
            change(*batch)
        return newest_table(*args)

    change(0, "A")
    monkeypatch.setattr(accounts, "_newest_table", while_listing)
    compact(spark, log, columns)
    compact(spark, log, columns)
    monkeypatch.undo()
    assert codes() == ["A", "B", "C"]

    # Only the first part of micro-batch 4 is there: it isn't finished, so it stays out of the table.
    (checkpoint / "commits").mkdir(parents=True)
    change(4, "E")
    assert compact(spark, log, columns, str(checkpoint)) is None
    for batch in range(4):
        (checkpoint / "commits" / str(batch)).touch()
    stored = spark.read.parquet(compact(spark, log, columns, str(checkpoint)))
    assert sorted(r["countrycode"] for r in stored.collect()) == ["A", "B", "C"]
    change(4, "F")
    assert codes() == ["A", "B", "C", "E", "F"]
