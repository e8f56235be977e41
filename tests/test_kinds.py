"""Types of zones on made-up taps, against a search over all ways to sort them."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from ridership.operators import kinds
from ridership.sources.taps import scan_tap_extracts

RAW = "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint"


def profiles(spark, rows):
    raw = spark.createDataFrame([("f", day, zone, "Bus", direction, band, n) for day, zone, direction, band, n in rows], RAW)
    return kinds.zone_profiles(kinds.zone_cells(scan_tap_extracts(raw)))


def spread(shares: np.ndarray, taps: np.ndarray, groups: tuple[int, ...]) -> float:
    total = 0.0
    for group in set(groups):
        own = np.array(groups) == group
        pooled = np.average(shares[own], axis=0, weights=taps[own])
        total += float((taps[own] * ((shares[own] - pooled) ** 2).sum(axis=1)).sum())
    return total


@pytest.mark.parametrize("seed", [1, 2])
def test_types_leave_little_spread(spark, seed):
    rng = random.Random(seed)
    days = ["2019-03-04", "2019-03-09"]  # a Monday and a Saturday
    rows = [(day, f"Z{z}", "in", band, rng.randint(0, 90)) for z in range(8) for day in days for band in ("AM", None)]
    zones = profiles(spark, rows)
    got = {r.zone: r for r in kinds.zone_types(zones, 3).collect()}
    table = {r.zone: r for r in zones.collect()}
    names = sorted(table)
    shares, taps = np.array([table[z].profile for z in names]), np.array([table[z].taps for z in names], dtype=float)
    assert shares.shape == (8, 4) and np.allclose(shares.sum(axis=1), 1)
    best = min(spread(shares, taps, groups) for groups in itertools.product(range(3), repeat=8))
    groups = tuple(got[z].type for z in names)
    mine = sum(r.taps * r.dist for r in got.values())
    assert mine == pytest.approx(spread(shares, taps, groups)) and mine <= 1.1 * best + 1e-9
    sizes = [groups.count(t) for t in (1, 2, 3)]
    assert sizes == sorted(sizes, reverse=True) and min(sizes) > 0
    centres = [np.average(shares[np.array(groups) == t], axis=0, weights=taps[np.array(groups) == t]) for t in (1, 2, 3)]
    for i, z in enumerate(names):
        gaps = [((shares[i] - c) ** 2).sum() for c in centres]
        assert got[z].dist == pytest.approx(gaps[got[z].type - 1]) and got[z].dist <= min(gaps) + 1e-12


def test_few_profiles_are_a_type_each(spark):
    rows = [
        ("2019-03-04", "A", "in", "AM", 1), ("2019-03-05", "A", "out", None, 2), ("2021-08-31", "A", "in", "AM", 6),
        ("2019-03-04", "B", "in", "AM", 10), ("2019-03-04", "B", "out", None, 20), ("2021-09-01", "B", "in", "AM", 99),
        ("2018-06-02", "C", "in", "AM", 5), ("2021-01-01", "C", "in", "AM", 5), ("2019-03-04", "C", "in", "AM", None),
        ("2020-02-15", "late", "in", "AM", 5), ("2019-03-04", "none", "in", "AM", 0), ("2019-03-04", None, "in", "AM", 5), ("n/a", "C", "in", "AM", 5),
    ]
    got = {tuple(r) for r in kinds.zone_types(profiles(spark, rows)).collect()}
    change = pytest.approx(100 * (6 - 33) / 33)
    assert {r[:4] for r in got} == {("A", 1, 3, 0.0), ("B", 1, 30, 0.0), ("C", 2, 5, 0.0)}
    assert {r[0]: r[4] for r in got} == {"A": change, "B": change, "C": None}
    assert kinds.zone_types(profiles(spark, rows[-4:])).collect() == []
