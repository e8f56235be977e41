"""Silent zones, band changes, correlations and estimated changes on made-up rows, with results
worked out by hand or by numpy; and reuse of the stored roll-up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from golden import write_golden_tables

from ridership.operators import batches, comparison, matching, quality
from ridership.plans import Study, exploration

FIRST = dt.date(2020, 3, 1)
COMPARE = "series string, area string, day date, change double"


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def test_silent_zones(spark):
    # The network misses day 5 altogether; zone B stops after day 1 and is back on day 9,
    # zone C stops for good after day 6, zone D starts late, a null zone only counts for the network.
    days = [n for n in range(12) if n != 5]
    rows = [("A", "Bus", day(n)) for n in days if n != 11] + [(None, "Bus", day(11))]
    rows += [("B", "Bus", day(n)) for n in (0, 1, 9, 10, 11)] + [("C", "Bus", day(6)), ("D", "Bus", day(10))]
    seen = quality.zone_days(spark.createDataFrame(rows + rows[:3] + [("A", "Bus", None)], "zone string, mode string, day date"))
    got = {tuple(r) for r in quality.silent_zones(seen, 5).collect()}
    assert got == {("B", "Bus", day(2), day(8), 6, True), ("C", "Bus", day(7), day(11), 5, False)}
    short = {tuple(r) for r in quality.silent_zones(seen, 1).collect()} - got
    assert short == {("A", "Bus", day(11), day(11), 1, False), ("D", "Bus", day(11), day(11), 1, False)}


def test_measure_correlation(spark):
    change, parks = [-10.0, -20.0, -20.0, -50.0, math.inf], [1.0, 4.0, 3.0, 9.0, 100.0]
    compare = spark.createDataFrame([("Bus", "X", day(i), c) for i, c in enumerate(change)] * 2 + [("Bus", "Y", day(0), 1.0)], COMPARE)
    index = [("X", day(i), p, 7.0) for i, p in enumerate(parks)]
    mobility = spark.createDataFrame(index + index[:2], "area string, day date, parks double, flat double")
    got = {r[:3]: r[3:] for r in map(tuple, comparison.measure_correlation(compare, mobility, ("parks", "flat")).collect())}
    assert got["Bus", "X", "parks"] == pytest.approx(
        (4, np.corrcoef(change[:4], parks[:4])[0, 1], np.corrcoef([4, 2.5, 2.5, 1], [1, 3, 2, 4])[0, 1])
    )
    assert got["Bus", "X", "flat"] == (4, None, None)
    assert got["Bus", "Y", "parks"] == got["Bus", "Y", "flat"] == (0, None, None)


def test_gap_free_change(spark):
    compare = spark.createDataFrame(
        [("Bus", "X", day(0), -10.0), ("Bus", "X", day(1), -20.0), ("Bus", "X", day(2), -36.0), ("Bus", "X", day(3), math.inf), ("Bus", "Y", day(0), 5.0)],
        COMPARE,
    )
    index = [("X", day(0), 1.0), ("X", day(1), 2.0), ("X", day(2), 3.0), ("X", day(3), 4.0), ("X", day(4), 5.0), ("X", day(5), None), ("Y", day(1), 1.0)]
    mobility = spark.createDataFrame(index, "area string, day date, transit_stations double")
    got = {(r.area, r.day): (r["index"], r.change, r.estimated, r.fitted_days, r.error) for r in comparison.gap_free_change(compare, mobility).collect()}
    slope, start = np.polyfit([1, 2, 3], [-10, -20, -36], 1)
    error = np.sqrt(np.mean((start + slope * np.array([1, 2, 3]) - [-10, -20, -36]) ** 2))
    assert got["X", day(4)] == pytest.approx((5.0, start + 5 * slope, True, 3, error))
    assert got["X", day(5)][:3] == (None, None, True)
    assert got["X", day(3)][:3] == (4.0, math.inf, False)
    assert got["Y", day(0)] == (None, 5.0, False, 0, None) and got["Y", day(1)] == (1.0, None, True, 0, None)
    assert len(got) == 8


def test_area_band_change(spark):
    def total(on, band, n):
        return dt.date.fromisoformat(on), "X", band, "Bus", "Entry/Boarding", n

    totals = spark.createDataFrame(
        [total("2019-03-04", "AM", 100), total("2020-03-02", "AM", 40), total("2019-03-04", None, 50), total("2020-03-02", None, 50),
         total("2019-03-04", "PM", 9)],
        "day date, area string, time_band string, mode string, direction string, total bigint",
    )
    none = spark.createDataFrame([], "mode string, day date")
    got = {r.time_band: tuple(r)[2:] for r in matching.area_band_change(totals, none).collect()}
    assert got == {"AM": (1, 100, 40, -60.0, 0.0, -60.0), None: (1, 50, 50, 0.0, -60.0, 60.0)}


def test_resend_corrections(spark):
    rows = [("a1", "Z", 5), ("a1", "Y", None), ("a1", None, 3), ("a2", "Z", 7), ("a2", "Y", None), ("a3", "Z", 7), ("a3", "Y", None)]
    extracts = spark.createDataFrame(
        [("a", f, FIRST, z, "Bus", "Entry/Boarding", "AM", n) for f, z, n in rows] + [("b", "b1", FIRST, "Z", "Bus", "Entry/Boarding", "AM", 1)],
        "batch string, source_file string, day date, zone string, mode string, direction string, time_band string, taps bigint",
    )
    got = {(r.replaced_file, r.winning_file, r.zone): tuple(r)[-5:] for r in batches.resend_corrections(extracts).collect()}
    assert got == {("a1", "a3", "Z"): (1, 5, 1, 7, 2), ("a1", "a3", None): (1, 3, 0, None, -3)}


def test_the_stored_rollup_is_reused_until_an_input_changes(spark, tmp_path):
    folder = write_golden_tables(spark, str(tmp_path / "in"))
    root = str(tmp_path / "store")
    first = Study(spark, folder, store_root=root).rollup
    assert Study(spark, folder, store_root=root).rollup.inputFiles() == first.inputFiles()
    taps = spark.read.parquet(f"{folder}/tap_counts.parquet")
    taps.limit(1).write.mode("append").parquet(f"{folder}/tap_counts.parquet")
    assert Study(spark, folder, store_root=root).rollup.agg({"rows": "sum"}).first()[0] == 1 + first.agg({"rows": "sum"}).first()[0]


def test_jobs_take_another_series(spark, tmp_path):
    folder = write_golden_tables(spark, str(tmp_path))
    assert {r.area for r in exploration.comparison_series(spark, folder, "Rail").collect()} == {"Barnet"}
    assert exploration.weekday_sequence(spark, folder, "Westminster", 2).count() == 1
