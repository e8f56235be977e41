"""The small hand-checked study: every expected value below was worked out by hand from
the rows in :mod:`golden`."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from golden import write_golden_tables
from ridership.operators import comparison, geography, quality, rollups, series
from ridership.plans.study import Study

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))
    return Study(spark, folder, store_root=str(tmp_path_factory.mktemp("golden_store")))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == pytest.approx(b)
    return a == b


def test_matched_change(study):
    got = {
        (r.match_key, r.area, r.mode, r.direction): (r.base_day, r.day, r.base_total, r.total, r.change)
        for r in study.matched.collect()
    }
    nan, inf = float("nan"), float("inf")
    want = {
        ("1-9-2", "Barnet", "Bus", "Entry/Boarding"): (D("2019-03-04"), D("2020-03-02"), 100, 50, -50.0),
        ("1-9-3", "Barnet", "Bus", "Entry/Boarding"): (D("2019-02-26"), D("2020-03-03"), 200, 100, -50.0),
        ("1-52-4", "Barnet", "Bus", "Entry/Boarding"): (D("2019-12-25"), D("2020-12-23"), 10, 40, 300.0),
        ("2-9-2", "Barnet", "Bus", "Entry/Boarding"): (D("2019-03-04"), D("2021-03-01"), 100, 25, -75.0),
        ("1-9-2", "Barnet", "Rail", "Entry/Boarding"): (D("2019-03-04"), D("2020-03-02"), 300, 30, -90.0),
        ("1-9-2", "Westminster", "Bus", "Entry/Boarding"): (D("2019-03-04"), D("2020-03-02"), 400, 100, -75.0),
        ("1-9-3", "Westminster", "Bus", "Entry/Boarding"): (D("2019-02-26"), D("2020-03-03"), 100, 80, -20.0),
        ("1-9-2", "Watford", "Bus", "Entry/Boarding"): (D("2019-03-04"), D("2020-03-02"), 10, 5, -50.0),
        ("1-9-2", "Barnet", "Bus", "Exit/Alighting"): (D("2019-03-04"), D("2020-03-02"), 0, 5, inf),
        ("2-9-2", "Barnet", "Bus", "Exit/Alighting"): (D("2019-03-04"), D("2021-03-01"), 0, 1, inf),
        ("1-9-3", "Barnet", "Bus", "Exit/Alighting"): (D("2019-02-26"), D("2020-03-03"), 0, 0, nan),
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(_same(a, b) for a, b in zip(got[k], v)), k


def test_outage_days(study):
    got = {(r.mode, r.day) for r in study.outages.collect()}
    assert got == {("Bus", D("2020-03-05")), ("Rail", D("2020-03-02")), ("Rail", D("2020-03-05"))}


def test_prepared_mobility_and_coverage(study):
    mob = study.mobility.collect()
    assert len(mob) == 7
    assert {r.area for r in mob} == {"Barnet", "Greenwich", "Westminster"}
    cov = {r.area: (r.zones, r.present, r.perc) for r in geography.area_coverage(study.observed).collect()}
    assert cov["Barnet"][:2] == (3, 2) and cov["Barnet"][2] == pytest.approx(200 / 3)
    assert cov["Greenwich"] == (1, 0, 0.0)
    assert cov["Westminster"] == (1, 1, 100.0)


def test_combined_mode_change(study):
    row = [r for r in study.combined.collect() if r.area == "Barnet" and r.day == D("2020-03-02")]
    assert len(row) == 1
    assert (row[0].base_total, row[0].total, row[0].change) == (400, 80, -80.0)
    assert row[0].mode == "bus_rail"


def test_distance_by_area_and_weekday(study):
    by_area = {(r.series, r.area): (r.dist, r["count"], r.adj_dist) for r in study.distances().collect()}
    assert by_area[("Bus", "Barnet")] == (150.0, 3, 50.0)
    assert by_area[("Bus", "Westminster")] == (None, 2, None)
    assert ("Bus", "Watford") not in by_area
    by_dow = {(r.series, r.dow_label): (r.dist, r["count"], r.adj_dist) for r in study.distances_by_weekday().collect()}
    assert by_dow[("Bus", "Mon")] == (141.0, 3, 47.0)
    assert by_dow[("Bus", "Tue")] == (None, 2, None)
    everything = {(r.series, r.area): r["count"] for r in study.distances(excluded_days=[]).collect()}
    assert everything[("Bus", "Barnet")] == 4


def test_extreme_days_keep_ties(study):
    top = study.top_days(3).where("series = 'Bus'")
    assert top.where("area = 'Barnet'").count() == 4
    got = {r.day: (r["count"], r.tot_change) for r in comparison.extreme_days(top).collect()}
    assert got == {
        D("2020-03-02"): (2, 125.0),
        D("2020-03-03"): (2, 70.0),
        D("2020-12-23"): (1, 300.0),
        D("2021-03-01"): (1, 75.0),
    }


def test_zero_count_days(study):
    got = {(r.day, r.mode, r.direction) for r in quality.zero_count_days(study.network).collect()}
    assert got == {(D("2019-03-04"), "Bus", "Exit/Alighting"), (D("2020-03-03"), "Bus", "Exit/Alighting")}


def test_daily_mean_index(study):
    got = {r.day: r.mean_transit for r in rollups.daily_mean_index(study.mobility).collect()}
    assert got == {D("2020-03-02"): -47.0, D("2020-03-03"): None, D("2020-12-23"): -60.0, D("2021-03-01"): -70.0}


def test_rank_by_value_breaks_ties_by_baseline_day(study):
    ranked = series.rank_by_value(study.series_days("Bus"))
    rows = ranked.where("area = 'Barnet' AND measure = 'change'").orderBy("rank").collect()
    assert [r.day for r in rows] == [D("2021-03-01"), D("2020-03-03"), D("2020-03-02"), D("2020-12-23")]
    assert [r.rank for r in rows] == [1, 2, 3, 4]


def test_rank_trend(study):
    got = {r.area: r for r in series.rank_trend(study.ranked("Bus")).collect()}
    assert got["Barnet"].n == 4
    assert got["Barnet"].slope == pytest.approx(3.5)
    assert got["Barnet"].intercept == pytest.approx(-62.5)
    # One finite index value: no line can be fitted.
    assert got["Westminster"].n == 1 and got["Westminster"].slope is None


def test_weekday_sequence_is_ordered_by_cycle_and_baseline_day(study):
    rows = series.weekday_sequence(study.matched, "Barnet", 2).collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert [r.day for r in rows][-1] == D("2021-03-01")


def test_complete_calendar_marks_absent_days(study):
    cal = quality.complete_calendar(study.network)
    absent = cal.where("absent").count()
    present_days = study.network.where("day between '2018-05-01' and '2021-08-31'").select("day").distinct().count()
    assert absent == 1219 - present_days
    assert cal.where("absent AND label <> 'NA NA'").count() == 0


def test_distance_skipping_nulls(study):
    got = {
        (r.series, r.area): (r.dist, r["count"], r.adj_dist)
        for r in comparison.distance_by_area(study.compare, skip_nulls=True).collect()
    }
    assert got[("Bus", "Barnet")] == (150.0, 3, 50.0)
    # Westminster's missing index day is left out rather than blanking the score.
    assert got[("Bus", "Westminster")] == (16.0, 1, 16.0)


def test_network_change_pools_every_area(study):
    from ridership.operators import matching

    rows = matching.network_change(study.daily_area_totals, study.outages).collect()
    got = {(r.mode, r.direction, r.day): (r.base_day, r.base_total, r.total, r.change) for r in rows}
    # Barnet, Westminster, Watford and the unknown zone Z9 all count.
    base, cur = 60 + 40 + 400 + 10 + 7, 50 + 100 + 5 + 7
    assert got[("Bus", "Entry/Boarding", D("2020-03-02"))][:3] == (D("2019-03-04"), base, cur)
    assert got[("Bus", "Entry/Boarding", D("2020-03-02"))][3] == pytest.approx(100 * (cur - base) / base)
    # 2020-03-05 is a bus outage day, so no mode is matched on it.
    assert not any(day == D("2020-03-05") for (_, _, day) in got)


def test_rail_outage_days_widen_the_removed_days(study):
    """2020-03-02 has Rail entries but no Rail exit (Bus has both), so only the wider rule
    removes it; its scores equal the bus-rule comparison with that day left out."""
    from pyspark.sql import functions as F

    from ridership.operators import matching

    s = study.settings
    pooled = matching.pooled_outage_days(study.outages, s)
    assert sorted(r.day for r in pooled.collect()) == [D("2020-03-02"), D("2020-03-05")]
    wider = comparison.distance_by_area(study.compare_with_outages(pooled), None, s)
    brute = comparison.distance_by_area(study.compare.where(F.col("day") != F.lit(D("2020-03-02"))), None, s)
    assert sorted(map(tuple, wider.collect())) == sorted(map(tuple, brute.collect()))

    effect = {(r.series, r.area): r for r in comparison.outage_rule_effect(study.distances(), wider).collect()}
    removed = {
        (r.series, r.area): r["count"]
        for r in study.compare.where(F.col("day") == F.lit(D("2020-03-02"))).groupBy("series", "area").count().collect()
    }
    assert removed, "the fixture should have rows on the rail outage day"
    for key, row in effect.items():
        assert row.days_removed == removed.get(key, 0)
        if row.days_all_outages is None:
            assert row.days == removed[key]


def test_band_change_pairs_each_band_with_its_own(study):
    """AM boardings on 2020-03-02 (50 + 100 + 5 + 7, unknown zone Z9 included) against the
    matched 2019-03-04 (60 + 400 + 10 + 7); the PM band has no current row that day."""
    from ridership.operators import batches, matching

    s = study.settings
    totals = rollups.daily_band_totals(batches.keep_latest_files(study.extracts, s))
    got = {
        (r.time_band, r.mode, r.direction, r.day): (r.base_day, r.base_total, r.total, r.change)
        for r in matching.band_change(totals, matching.outage_days(totals, s), s).collect()
    }
    assert got[("AM", "Bus", "Entry/Boarding", D("2020-03-02"))] == (
        D("2019-03-04"), 477, 162, pytest.approx(100.0 * (162 - 477) / 477)
    )
    assert not any(k[0] == "PM" and k[3] == D("2020-03-02") for k in got)
    assert not any(k[3] == D("2020-03-05") for k in got)


def test_zone_row_shares_match_a_plain_count(study):
    """Zone row counts of the golden extract (one file, so every row is kept) counted in
    Python: order, shares and lookup membership agree, and a limit below the number of
    zones keeps the heaviest ones."""
    import collections

    from golden import TAPS, ZONES
    from ridership.operators import batches

    counts = collections.Counter(row[1] for row in TAPS)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    known = {z for z, _ in ZONES}
    per_zone = quality.rows_per_zone(batches.keep_latest_files(study.extracts, study.settings))
    got = [tuple(r) for r in quality.zone_row_shares(per_zone, study.lookup).collect()]
    want = [(i + 1, z, n, pytest.approx(100.0 * n / len(TAPS)), z in known) for i, (z, n) in enumerate(order)]
    assert sorted(got) == want
    top2 = [r.zone for r in quality.zone_row_shares(per_zone, study.lookup, n=2).collect()]
    assert sorted(top2) == sorted(z for z, _ in order[:2])
