"""Released zone counts and held-out estimates on made-up rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from ridership.operators import estimates, release
from ridership.sources.taps import scan_tap_extracts
from ridership.sources.zones import scan_zone_lookup

MONTH = dt.date(2020, 3, 1)


def plain_release(counts: dict[str, int], least: int) -> dict[str, tuple]:
    """Hides one count after another."""
    hidden = {z for z, n in counts.items() if 0 < n < least}
    total = sum(counts.values())
    while hidden and (len(hidden) == 1 or sum(counts[z] for z in hidden) < least):
        left = sorted((n, z) for z, n in counts.items() if n > 0 and z not in hidden)
        if not left:
            total = None
            break
        hidden.add(left[0][1])
    return {z: (None if z in hidden else n, total) for z, n in counts.items()}


def test_small_counts_cannot_be_worked_out(spark):
    rng = random.Random(8)
    groups = {f"A{i}": {f"Z{j}": rng.choice([0, 0, 1, 2, 4, 9, 10, 11, 11, 30]) for j in range(rng.randint(1, 6))} for i in range(150)}
    rows = [(MONTH, area, zone, "Bus", None, n) for area, counts in groups.items() for zone, n in counts.items()]
    counts = spark.createDataFrame(rows, "month date, area string, zone string, mode string, direction string, count bigint")
    got = {(r.area, r.zone): (r.taps, r.area_taps) for r in release.hide_small_counts(counts, 10).collect()}
    assert got == {(area, zone): out for area, counts in groups.items() for zone, out in plain_release(counts, 10).items()}


def test_monthly_counts(spark):
    lookup = scan_zone_lookup(spark.createDataFrame([("Z1", "B"), ("Z1", "A"), ("Z2", "B")], "lsoa11cd string, lad19nm string"))
    rows = [("2020-03-02", "Z1", 4), ("2020/3/9", "Z1", None), ("20200331", "Z1", 3), ("n/a", "Z1", 9), ("2020-04-01", "Z2", None), ("2020-04-01", None, 5), ("2020-04-01", "Z9", 5)]
    kept = scan_tap_extracts(spark.createDataFrame([("f", d, z, "Bus", "x", "AM", n) for d, z, n in rows], "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint"))
    got = {tuple(r) for r in release.monthly_zone_counts(kept, lookup).collect()}
    assert got == {(MONTH, "A", "Z1", "Bus", "x", 7), (dt.date(2020, 4, 1), "B", "Z2", "Bus", "x", 0)}


def test_estimates_use_the_other_months_only(spark):
    """The weights are compared with those of ordinary least squares on rows added for the penalty."""
    rng = np.random.default_rng(6)
    days = [dt.date(2020, 3, 1) + dt.timedelta(i) for i in range(75)]
    x = rng.normal(size=(75, 3)) * 9
    x[4, 0], x[:, 2] = np.nan, 5.0
    y = 2 * np.nan_to_num(x[:, 0]) - x[:, 1] + rng.normal(size=75)
    compare = [("Bus", "A", d, float(v)) for d, v in zip(days, y, strict=True)]
    compare += [compare[3], ("Bus", "A", dt.date(2020, 12, 23), 1e6), ("Bus", "A", dt.date(2020, 8, 1), float("inf")), ("Rail", "A", days[0], 1.0)]
    index = [("A", d, *(None if np.isnan(v) else float(v) for v in row)) for d, row in zip(days, x, strict=True)]
    got = {(r.series, r.month): tuple(r)[3:] for r in estimates.holdout_errors(
        spark.createDataFrame(compare, "series string, area string, day date, change double"),
        spark.createDataFrame(index, "area string, day date, a double, b double, c double"), ("a", "b", "c")).collect()}
    assert got["Rail", MONTH] == (1, None, None, None) and len(got) == 4
    own = np.array([d.month == 4 for d in days])
    z = np.nan_to_num((x - np.nanmean(x[~own], axis=0)) / np.where([1, 1, 0], np.nanstd(x[~own], axis=0), 1))
    design = np.vstack([np.column_stack([np.ones((~own).sum()), z[~own]]), np.eye(4)[1:]])
    weights = np.linalg.lstsq(design, np.append(y[~own], [0, 0, 0]), rcond=None)[0]
    off = np.column_stack([np.ones(own.sum()), z[own]]) @ weights - y[own]
    plain = np.sqrt(np.mean((y[~own].mean() - y[own]) ** 2))
    assert got["Bus", dt.date(2020, 4, 1)] == pytest.approx((30, np.sqrt(np.mean(off**2)), off.mean(), plain))
