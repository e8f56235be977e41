"""The streaming ingest of weekly extracts: resends replace their batch, an older file
arriving late is ignored, and a restarted stream takes in only the new files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridership.sources.taps import scan_tap_extracts
from ridership.operators import batches, geography, rollups
from ridership.sources.zones import scan_zone_lookup
from ridership.streaming import (
    RAW_TAP_SCHEMA,
    apply_delivery,
    apply_new_extracts,
    read_daily_totals,
    read_incremental_snapshot,
    run_daily_totals,
    run_tap_ingest,
)
from ridership.streaming.daily_totals import contributions_of

# Made-up extract rows: (source_file, trafficdate, zone, mode, direction, band, taps).
WEEK1 = [
    ("2020-03-02_taps.csv", "2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 10),
    ("2020-03-02_taps.csv", "2020-03-03", "Z2", "Bus", "Entry/Boarding", "AM", None),
]
WEEK1_RESEND = [
    ("2020-03-02_taps_resend.csv", "2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 12),
    ("2020-03-02_taps_resend.csv", "2020-03-03", "Z2", "Bus", "Entry/Boarding", "AM", 7),
    ("2020-03-02_taps_resend.csv", "2020-03-03", "Z2", "Bus", "Entry/Boarding", "AM", 7),
]
WEEK2 = [
    ("2020-03-09_taps.csv", "2020-03-09", "Z9", "Rail", "Exit/Alighting", "PM", 3),
    # a late row of the first week, delivered with the second
    ("2020-03-09_taps.csv", "2020/3/4", "Z1", "Rail", "Exit/Alighting", "PM", 1),
]


def _lookup(spark):
    raw = spark.createDataFrame(
        [(1, "Z1", "a", "E1", "Barnet"), (2, "Z2", "b", "E1", "Barnet")],
        "fid bigint, lsoa11cd string, lsoa11nm string, lad19cd string, lad19nm string",
    )
    return scan_zone_lookup(raw)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_TAP_SCHEMA)


def _batch_snapshot(spark, rows):
    extracts = scan_tap_extracts(_raw(spark, rows))
    return geography.enrich_with_area(batches.keep_latest_files(extracts), _lookup(spark))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_resend_replaces_and_an_older_file_is_ignored(spark, tmp_path):
    root = str(tmp_path / "snapshot")
    lookup = _lookup(spark)
    assert apply_new_extracts(_raw(spark, WEEK1_RESEND), root, lookup) == 1
    # the original arrives after its resend: nothing changes
    assert apply_new_extracts(_raw(spark, WEEK1 + WEEK2), root, lookup) == 1
    got = read_incremental_snapshot(spark, root)
    want = _batch_snapshot(spark, WEEK1 + WEEK1_RESEND + WEEK2)
    assert _rows(got) == _rows(want.select(*got.columns))
    late = got.where(F.col("source_file") == "2020-03-09_taps.csv").where(F.col("day") == dt.date(2020, 3, 4))
    assert late.count() == 1


def _deliver(spark, rows, folder, name):
    _raw(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_resumes_from_its_checkpoint(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "snapshot")
    lookup = _lookup(spark)
    staged = str(tmp_path / "staged")
    _deliver(spark, WEEK1, staged, "w1")
    _deliver(spark, WEEK1_RESEND + WEEK2, staged, "w2")

    def move(name):
        part = next(p for p in (tmp_path / "staged" / name).iterdir() if p.suffix == ".parquet")
        part.rename(landing / f"{name}.parquet")

    move("w1")
    first = run_tap_ingest(spark, str(landing), root, lookup)
    assert _rows(first) == _rows(_batch_snapshot(spark, WEEK1).select(*first.columns))
    move("w2")
    second = run_tap_ingest(spark, str(landing), root, lookup)
    want = _batch_snapshot(spark, WEEK1 + WEEK1_RESEND + WEEK2)
    assert _rows(second) == _rows(want.select(*second.columns))


def test_csv_stream_checks_each_header(spark, tmp_path):
    """Made-up CSV extracts: a file in the declared column order is taken in; a file with
    two columns swapped stops the stream rather than swapping their values."""
    header = "source_file,trafficdate,lsoa_2011,mode,entryexit,period,n\n"
    good = tmp_path / "good"
    good.mkdir()
    (good / "2020-03-02_taps.csv").write_text(
        header + "2020-03-02_taps.csv,2020-03-02,Z1,Bus,Entry/Boarding,AM,10\n"
        "2020-03-02_taps.csv,2020-03-03,Z2,Bus,Entry/Boarding,AM,NA\n"
    )
    lookup = _lookup(spark)
    got = run_tap_ingest(spark, str(good), str(tmp_path / "snap_good"), lookup, file_format="csv")
    want = _batch_snapshot(spark, WEEK1)
    assert _rows(got) == _rows(want.select(*got.columns))

    swapped = tmp_path / "swapped"
    swapped.mkdir()
    (swapped / "2020-03-02_taps.csv").write_text(
        "source_file,lsoa_2011,trafficdate,mode,entryexit,period,n\n"
        "2020-03-02_taps.csv,Z1,2020-03-02,Bus,Entry/Boarding,AM,10\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        run_tap_ingest(spark, str(swapped), str(tmp_path / "snap_swapped"), lookup, file_format="csv")


def test_parts_of_one_extract_are_all_kept(spark, tmp_path):
    root, lookup = str(tmp_path / "snapshot"), _lookup(spark)
    for part in (WEEK1[:1], WEEK1[1:]):
        apply_new_extracts(_raw(spark, part), root, lookup)
    got = read_incremental_snapshot(spark, root)
    assert _rows(got) == _rows(_batch_snapshot(spark, WEEK1).select(*got.columns))


def _totals(spark, rows):
    """The same totals, over all rows at once."""
    return rollups.daily_area_totals(rollups.daily_area_rollup(_batch_snapshot(spark, rows)))


# Only the replaced extract has a row on this day.
VANISHING = [("2020-03-02_taps.csv", "2020-03-06", "Z1", "Bus", "Entry/Boarding", "AM", 4), ("2020-03-02_taps.csv", "n/a", "Z9", None, "Entry/Boarding", "AM", 4)]


@pytest.mark.parametrize(
    "deliveries",
    [
        [WEEK1 + VANISHING, WEEK2, WEEK1_RESEND],
        [WEEK1_RESEND[:1], WEEK1 + VANISHING, WEEK1_RESEND[1:] + WEEK2[:1], WEEK2[1:]],
        [VANISHING, WEEK1, WEEK1_RESEND[2:], WEEK1_RESEND[:2], WEEK2],
    ],
)
def test_daily_totals_follow_deliveries_in_any_order(spark, tmp_path, deliveries):
    root, lookup = str(tmp_path / "totals"), _lookup(spark)
    so_far = []
    for number, rows in enumerate(deliveries):
        so_far += rows
        apply_delivery(_raw(spark, rows), number, root, lookup)
        apply_delivery(_raw(spark, rows), number, root, lookup)  # handed over again
        assert _rows(read_daily_totals(spark, root)) == _rows(_totals(spark, so_far))


def test_daily_totals_leave_untouched_days_alone(spark, tmp_path):
    """The second delivery writes no day of the first; a stopped delivery starts afresh."""
    landing, root, lookup = str(tmp_path / "landing"), str(tmp_path / "totals"), _lookup(spark)
    _deliver(spark, WEEK1, landing, "one")
    run_daily_totals(spark, landing, root, lookup, recursive=True)
    spark.range(1).write.parquet(f"{root}/totals/000000000001-stopped")  # left by a run that ended midway
    _deliver(spark, WEEK2, landing, "two")
    got = run_daily_totals(spark, landing, root, lookup, recursive=True)
    assert _rows(got) == _rows(_totals(spark, WEEK1 + WEEK2))
    (second,) = [p.name for p in (tmp_path / "totals" / "_commits").iterdir() if p.name.startswith("000000000001-")]
    days = {r.day for r in spark.read.parquet(f"{root}/totals/{second}").collect()}
    assert days == {dt.date(2020, 3, 9), dt.date(2020, 3, 4)}
    assert _rows(run_daily_totals(spark, landing, root, lookup, recursive=True)) == _rows(got)


def test_delivered_rows_are_summed_by_area_before_they_are_shuffled(spark):
    """Tasks sum their own rows to areas, so the number of zones doesn't add to the shuffle."""
    got = contributions_of(_raw(spark, WEEK1 + WEEK2), _lookup(spark))
    plan = got._jdf.queryExecution().sparkPlan().toString()
    below_join = plan[plan.index("BroadcastHashJoin") :]
    assert "HashAggregate" not in below_join
    assert sum(r.rows for r in got.collect()) == len(WEEK1 + WEEK2)
