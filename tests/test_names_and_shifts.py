"""Name links, level shifts, late rows, repeated files and faults on made-up rows, against plain
versions or results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ridership.operators import arrivals, faults, names, shifts
from ridership.plans import checks, exploration
from ridership.sources.taps import scan_tap_extracts
from ridership.sources.zones import scan_zone_lookup

PLACES = ["London Borough of Ashgrove", "Quenby", "City of Quenby", " Kelmarsh ", "St. Ives", "Åby-Söder", "Nowhere", "", None, "Ashgrove Ashgrove"]
AUTHORITIES = ["Ashgrove", "Quenby and Rushmere", "Rushmere and Quenby", "kelmarsh", "Ives St", "Söder åby", "City of York", "Ashgrove", " "]


def plain_links(places: list[str | None], authorities: list[str | None]) -> list[tuple]:
    def words(name: str) -> set[str]:
        return set(re.findall(r"[^\W_]+", name.lower()))

    sides = [sorted({n.strip() for n in side if n and n.strip()}) for side in (places, authorities)]
    held = Counter(w for side in sides for n in side for w in words(n))
    pairs = []
    for place in sides[0]:
        for authority in sides[1]:
            a, b = words(place), words(authority)
            if a & b:
                pairs.append((-round(sum(1 / held[w] for w in a & b) / sum(1 / held[w] for w in a | b), 6), place, authority))
    links: dict[str, tuple] = {}
    for score, place, authority in sorted(pairs, key=lambda p: (p[0], p[1].encode(), p[2].encode())):
        if place not in links and authority not in {a for a, _ in links.values()}:
            links[place] = (authority, -score)
    return [(place, *links.get(place, (None, None))) for place in sides[0]]


def _names(spark, texts):
    return names.distinct_names(spark.createDataFrame([(t,) for t in texts], "n string"), "n")


def test_names_are_linked_from_the_best_score_down(spark):
    got = {tuple(r) for r in names.link_names(_names(spark, PLACES), _names(spark, AUTHORITIES)).collect()}
    assert got == set(plain_links(PLACES, AUTHORITIES))
    assert len(got) == 8
    rng = random.Random(2)
    many = [[" ".join(rng.choices("ab bc cd de ef".split(), k=rng.randint(1, 3))) for _ in range(14)] for _ in range(2)]
    got = {tuple(r) for r in names.link_names(_names(spark, many[0]), _names(spark, many[1])).collect()}
    assert got == set(plain_links(*many))
    assert names.link_names(_names(spark, ["x"]), _names(spark, [])).first().asDict() == {"place": "x", "authority": None, "score": None}


def test_name_links_match_on_whole_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = [[r[0] for r in spark.read.parquet(f"{folder}/{t}.parquet").select(c).distinct().collect()] for t, c in (("mobility_reports", "sub_region_2"), ("zone_lookup", "lad19nm"))]
    assert {tuple(r) for r in checks.area_name_links(spark, folder).collect()} == set(plain_links(*texts))


def plain_cuts(values: list[float], least_run: int, penalty: float) -> list[int]:
    """Tries every way to cut."""
    n = len(values)
    price = penalty * math.log(n) * sum((a - b) ** 2 for a, b in zip(values[1:], values[:-1], strict=True)) / (n - 1) / 2
    ways = []
    for k in range(n // least_run):
        for cuts in combinations(range(1, n), k):
            at = [0, *cuts, n]
            if all(b - a >= least_run for a, b in zip(at[:-1], at[1:], strict=True)):
                runs = [values[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                ways.append((round(sum(float(np.var(r)) * len(r) for r in runs) + k * price, 6), k, cuts))
    return list(min(ways)[2])


def test_cuts_are_the_best_of_all():
    rng = random.Random(4)
    for trial in range(150):
        values = [float(rng.choice([0, 0, 1, 5, 9]) + (i > 7) * rng.choice([0, 6])) for i in range(14)]
        assert shifts.best_cuts(np.array(values), 3, trial % 5) == (plain_cuts(values, 3, trial % 5) if len(set(values)) > 1 else []), values
    assert shifts.best_cuts(np.full(50, 0.1)) == [] and shifts.best_cuts(np.arange(13.0) ** 3) == []


def test_planted_shifts_are_found_on_their_day(spark):
    first = dt.date(2020, 3, 1)
    rng = np.random.default_rng(1)
    rows = []
    for area, levels in (("A", [0, -60, -20]), ("B", [5, 5, 5])):
        for i in range(90):
            rows.append(("Bus", area, "change", first + dt.timedelta(i), levels[i // 30] + float(rng.normal())))
    rows += [("Bus", "A", "change", first, None), ("Bus", "A", "change", None, 3.0), rows[5]]
    series = spark.createDataFrame(rows, "series string, area string, measure string, day date, value double")
    got = {r.day: (r.area, round(r.before, -1), round(r.after, -1)) for r in shifts.level_shifts(series).collect()}
    assert got == {first + dt.timedelta(30): ("A", 0, -60), first + dt.timedelta(60): ("A", -60, -20)}
    assert shifts.level_shifts(series.where("false")).count() == 0


def test_level_shifts_cover_every_series(spark, data_dir):
    got = exploration.level_shifts(spark, f"{data_dir}/sf0.001").collect()
    assert {r.series for r in got} == {"Bus", "Rail", "bus_rail"}


RAW = "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint"


def test_arrival_estimates_follow_the_known_late_share(spark):
    """Each week 90 taps come in time, 9 a week late and 1 two weeks late."""
    monday = dt.date(2020, 1, 6)
    rows = []
    for week in range(8):
        day = monday + dt.timedelta(7 * week + 2)
        for lag, taps in ((0, 90), (1, 9), (2, 1)):
            if week + lag < 8:
                rows.append((f"{monday + dt.timedelta(7 * (week + lag))}_taps.csv", str(day), "Z", "Bus", "Exit/Alighting", "AM", taps))
    rows += [("no date!!_taps.csv", "2020-01-08", "Z", "Bus", "Exit/Alighting", "AM", 500), (rows[0][0], "n/a", "Z", "Bus", "", "", 7), (rows[0][0], "2020-01-08", "Z", "Bus", "", "", None)]
    kept = scan_tap_extracts(spark.createDataFrame(rows, RAW))
    got = {r.age: (r.arrived, r.completeness, r.expected) for r in arrivals.arrival_completeness(arrivals.arrivals(kept)).collect()}
    assert len(got) == 8
    assert got[0] == pytest.approx((90, 0.9, 100)) and got[1] == pytest.approx((99, 0.99, 100)) and got[5] == (100, 1, 100)


def test_repeated_weeks_are_found(spark):
    week = [("2020-03-0%d" % d, z, "Bus", "Exit/Alighting", "AM", n) for d in (2, 3) for z, n in (("A", 1), ("A", 1), ("B", None), (None, 4))]
    rows = [("a", *r) for r in week] + [("b", r[0].replace("-", "/"), *r[1:]) for r in week[::-1]] + [("c", *week[0]), ("c", "2020-03-02", "Q", "Bus", "Exit/Alighting", "AM", 1), ("d", "n/a", "A", "", "", "", 1)]
    got = {r.file: tuple(r)[1:] for r in arrivals.repeated_deliveries(scan_tap_extracts(spark.createDataFrame(rows, RAW))).collect()}
    assert got == {"a": (8, "b", 8, 100.0), "b": (8, "a", 8, 100.0), "c": (2, "a", 1, 50.0), "d": (1, None, 0, 0.0)}


def test_rows_of_one_file_are_left_out_early(spark):
    once = [(f"f{i % 3}", f"2020-03-{i % 28 + 1:02d}", f"Z{i}", "Bus", None, "AM", i) for i in range(2000)]
    twice = [("f1", "2020-03-02", None, "Rail", "", "AM", i) for i in range(50)]
    rows = spark.createDataFrame(once + once + twice + [("f2", *r[1:]) for r in twice], RAW).repartition(3)
    got = arrivals.maybe_shared(scan_tap_extracts(rows))
    assert got.where("mode = 'Rail'").count() == 100
    assert got.where("mode = 'Bus'").count() < 100


def test_each_fault_is_counted(spark):
    lookup = scan_zone_lookup(spark.createDataFrame([("A", "Barnet"), ("A", "Barnet"), ("B", "Brent")], "lsoa11cd string, lad19nm string"))
    rows = [("2020-03-02", "A", "Bus", "Entry/Boarding", 5), ("2020-02-30", None, "Bus", "Exit/Alighting", None), ("2020-03-03", "X", "Bus", "Exit/Alighting", 1), ("2020-03-03", "X", "Bus", "Exit/Alighting", 1)]
    kept = scan_tap_extracts(spark.createDataFrame([("f", *r[:4], "AM", r[4]) for r in rows], RAW))
    mobility = spark.createDataFrame([("Barnet", dt.date(2020, 3, 2), 1.0), ("Barnet", dt.date(2020, 3, 2), None), ("Camden", None, 2.0)], "area string, day date, transit_stations double")
    got = {r[0]: r[1:] for r in map(tuple, faults.quality_checks(faults.tag_tap_rows(kept, lookup), lookup, mobility).collect())}
    assert got == {
        "day_unread": (1, 4), "zone_missing": (1, 4), "zone_unknown": (2, 4), "taps_missing": (1, 4),
        "day_absent": (1217, 1219), "bus_exit_outage": (1, 1219), "zone_repeated": (1, 2), "area_without_zones": (1, 2),
        "index_repeated": (1, 2), "index_missing": (1, 2),
    }
    nothing = faults.quality_checks(faults.tag_tap_rows(kept.where("false"), lookup), lookup.where("false"), mobility.where("false"))
    assert nothing.count() == 10 and nothing.where("failed > total").isEmpty()
