"""Date readers against Python's calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_date, parse_slip_date, parse_year_day_month


def _py(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_year_day_month(spark):
    cases = ["2024-29-2", "2023-29-2", "2022-5-3", "2022-03-25", "2022-25-03T09:30:00", "0-1-1", "2022-0-1",
             "2022-1-13", "2022-31-12", "2022-31-11", "x-1-1", "2022-1", "2022-1-1-1", "", None, "2022- 5-3"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_year_day_month(F.substring_index("t", "T", 1)).alias("d")).collect()}

    def expect(t):
        if t is None:
            return None
        parts = t.split("T")[0].split("-")
        if len(parts) != 3 or not all(p.strip().isdigit() for p in parts):
            return None
        y, d, m = (int(p) for p in parts)
        return _py(y, m, d) if 1 <= y <= 9999 else None

    assert got == {t: expect(t) for t in cases}


def test_iso_and_slip_dates(spark):
    cases = ["2024-02-29", "2023-02-29", "2021-13-01", "2021-1-01", "30/02/2021", "3/1/2019", "03/01/2019",
             "29/2/2024", "1/13/2020", "2020-12-31", None, "31/12/99"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select("t", parse_iso_date(F.col("t")).alias("iso"), parse_slip_date(F.col("t")).alias("slip")).collect()
    for r in rows:
        t = r.t
        iso = None
        if t and len(t) == 10 and t[4] == "-" and t[7] == "-" and t.replace("-", "").isdigit():
            iso = _py(int(t[:4]), int(t[5:7]), int(t[8:]))
        slip = iso
        if t and t.count("/") == 2:
            d, m, y = t.split("/")
            slip = _py(int(y), int(m), int(d)) if len(y) == 4 and 1 <= len(d) <= 2 and 1 <= len(m) <= 2 else None
        assert (r.iso, r.slip) == (iso, slip), t
