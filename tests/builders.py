"""Small raw tables built by the tests, in the column layout of the real inputs."""

from __future__ import annotations

import datetime

YEARS = list(range(2000, 2015))
LOADED = datetime.datetime(2022, 3, 1, 0, 0, 0)

ACCOUNT_SCHEMA = ("countrycode string, country string, year int, delta double, LabShare double, "
                  "rhonatcur double, Knatcur double, XGDPnatcur double, pop double, "
                  "loaded_at timestamp")
RATE_SCHEMA = ("LOCATION string, INDICATOR string, SUBJECT string, MEASURE string, "
               "FREQUENCY string, TIME int, Value double, Flag_Codes string")
CLASS_SCHEMA = "countrycode string, country string, wb_income_group string, region string"
INDUSTRY_SCHEMA = ("country string, variable string, description string, code string, "
                   + ", ".join(f"y{y} double" for y in YEARS))


def accounts(spark, rows):
    """rows: (code, year, labshare, delta, K, XGDP[, loaded_at])."""
    out = []
    for r in rows:
        code, year, share, delta, k, g = r[:6]
        loaded = r[6] if len(r) > 6 else LOADED
        ocr = None if k in (None, 0) or g is None else g / k
        out.append((code, f"Country {code}", year, delta, share, ocr, k, g, 1.0, loaded))
    return spark.createDataFrame(out, ACCOUNT_SCHEMA)


def rates(spark, rows, indicator="PPP"):
    """rows: (code, year, value)."""
    return spark.createDataFrame(
        [(c, indicator, "TOT", "NATUSD", "A", y, v, None) for c, y, v in rows], RATE_SCHEMA)


def classes(spark, rows):
    """rows: (code, group)."""
    return spark.createDataFrame([(c, f"Country {c}", g, "Region") for c, g in rows], CLASS_SCHEMA)


def industry_accounts(spark, cells):
    """cells: (country, code, variable, value) in year 2000; other years empty."""
    rows = [(c, v, f"Industry {i}", i, value, *([None] * (len(YEARS) - 1)))
            for c, i, v, value in cells]
    return spark.createDataFrame(rows, INDUSTRY_SCHEMA)


def names(spark, rows):
    return spark.createDataFrame(rows, "Acronym string, Name string")
