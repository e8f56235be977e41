"""Readers and stored tables, on small files written into a fresh folder per test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from ridership.functions import clean_column_names
from ridership.operators import batches, geography
from ridership.sources import (
    read_mobility_csv,
    read_tap_csv_folder,
    read_tap_table,
    read_zone_csv,
    scan_mobility_reports,
    scan_tap_extracts,
    scan_zone_lookup,
)
from ridership.sources import snapshots

D = dt.date.fromisoformat


def _write(folder, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_header_cleaning():
    assert clean_column_names(["TRAFFICDATE", "LSOA 2011", "Mode", "ENTRYEXIT", "Period", "N"]) == [
        "trafficdate", "lsoa_2011", "mode", "entryexit", "period", "n",
    ]
    assert clean_column_names(["a", "A", "a"]) == ["a", "a_2", "a_3"]


def test_tap_files_bind_by_name(spark, tmp_path):
    folder = str(tmp_path / "taps")
    _write(folder, "2020-03-02_taps.csv",
           "trafficdate,lsoa_2011,mode,entryexit,period,n\n2020-03-02,Z1,Bus,Entry/Boarding,AM,5\n")
    _write(folder, "2020-03-09_taps.csv",
           "n,mode,lsoa_2011,trafficdate,entryexit,period\n7,Rail,Z2,2020-03-09,Exit/Alighting,PM\n")
    _write(folder, "2020-03-16_taps.csv",
           "TRAFFICDATE,LSOA 2011,Mode,ENTRYEXIT,N,extra\n20200316,Z3,Bus,Entry/Boarding,NA,x\n")
    rows = {r.zone: r for r in scan_tap_extracts(read_tap_csv_folder(spark, folder)).collect()}
    assert rows["Z1"].taps == 5 and rows["Z1"].mode == "Bus" and rows["Z1"].day == D("2020-03-02")
    assert rows["Z2"].taps == 7 and rows["Z2"].mode == "Rail" and rows["Z2"].direction == "Exit/Alighting"
    assert rows["Z2"].time_band == "PM"
    # The third file has no time band and a missing count.
    assert rows["Z3"].time_band is None and rows["Z3"].taps is None and rows["Z3"].day == D("2020-03-16")
    assert rows["Z3"].source_file == "2020-03-16_taps.csv" and rows["Z3"].batch == "2020-03-16"


def test_file_without_required_column_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "taps")
    _write(folder, "2020-03-02_taps.csv", "trafficdate,lsoa_2011,mode,period,n\n2020-03-02,Z1,Bus,AM,5\n")
    with pytest.raises(ValueError, match="entryexit"):
        read_tap_csv_folder(spark, folder)


def test_latest_file_per_batch(spark, tmp_path):
    folder = str(tmp_path / "taps")
    header = "trafficdate,lsoa_2011,mode,entryexit,period,n\n"
    _write(folder, "2020-03-01_a.csv", header + "2020-03-01,Z1,Bus,Entry/Boarding,AM,1\n" * 2)
    _write(folder, "2020-03-01_b.csv", header + "2020-03-01,Z1,Bus,Entry/Boarding,AM,2\n" * 3)
    extracts = scan_tap_extracts(read_tap_csv_folder(spark, folder))
    assert extracts.count() == 5
    kept = batches.keep_latest_files(extracts).collect()
    assert len(kept) == 3 and {r.source_file for r in kept} == {"2020-03-01_b.csv"}
    report = batches.latest_file_per_batch(extracts).collect()
    assert [(r.batch, r.file, r.files, r.rows_kept, r.rows_replaced) for r in report] == [
        ("2020-03-01", "2020-03-01_b.csv", 2, 3, 2)
    ]


def test_day_parsing(spark):
    texts = ["2020-02-15", "2020/2/5", "20200215", "2020-02-15 00:00:00", "2020-02-30", "x", "", "2020-13-01", "2020-3-2"]
    raw = spark.createDataFrame(
        [("f.csv", t, "Z", "Bus", "Entry/Boarding", "AM", 1) for t in texts],
        "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint",
    )
    got = {r.trafficdate: r.day for r in scan_tap_extracts(raw).collect()}
    assert got == {
        "2020-02-15": D("2020-02-15"), "2020/2/5": D("2020-02-05"), "20200215": D("2020-02-15"),
        "2020-02-15 00:00:00": D("2020-02-15"), "2020-02-30": None, "x": None, "": None,
        "2020-13-01": None, "2020-3-2": D("2020-03-02"),
    }


def test_zone_listed_twice_doubles_its_taps(spark, tmp_path):
    path = _write(str(tmp_path), "zones.csv", "FID,LSOA11CD,LSOA11NM,LAD19CD,LAD19NM\n1,Z1,a,E1,Barnet\n1,Z1,a,E1,Barnet\n")
    lookup = scan_zone_lookup(read_zone_csv(spark, path))
    taps = spark.createDataFrame([("Z1", 5), ("Z9", 1), (None, 2)], "zone string, taps bigint")
    rows = geography.enrich_with_area(taps, lookup).collect()
    assert sorted((r.zone or "", r.area or "") for r in rows) == [("", ""), ("Z1", "Barnet"), ("Z1", "Barnet"), ("Z9", "")]


def test_mobility_files_stack_by_name(spark, tmp_path):
    folder = str(tmp_path / "mob")
    _write(folder, "2020_region_mobility_report.csv",
           "country_region_code,sub_region_1,sub_region_2,date,transit_stations_percent_change_from_baseline\n"
           "GB,Greater London,City of Westminster,2020-03-02,-40\n")
    _write(folder, "2021_region_mobility_report.csv",
           "sub_region_1,date,sub_region_2,parks_percent_change_from_baseline\n"
           "Greater London,2021-01-04,City of Westminster,12\n")
    rows = sorted(scan_mobility_reports(read_mobility_csv(spark, folder)).collect(), key=lambda r: r.day)
    assert rows[0].transit_stations == -40.0 and rows[0].parks is None
    assert rows[1].parks == 12.0 and rows[1].transit_stations is None and rows[1].country_region_code is None
    assert rows[1].source_file == "2021_region_mobility_report.csv"


def test_stored_table_is_replaced_atomically(spark, tmp_path):
    path = str(tmp_path / "store" / "t")
    df1 = spark.createDataFrame([(1, D("2020-01-05")), (2, None)], "x int, day date")
    snapshots.write_table(df1.selectExpr("x", "day", "trunc(day, 'month') AS month"), path, ("month",))
    first = snapshots.read_table(spark, path)
    assert sorted(r.x for r in first.collect()) == [1, 2]
    # A version whose write never committed is ignored by readers.
    os.makedirs(os.path.join(path, "data", "99999999T999999999999-unfinished"))
    df2 = spark.createDataFrame([(3, D("2020-02-05"))], "x int, day date")
    snapshots.write_table(df2.selectExpr("x", "day", "trunc(day, 'month') AS month"), path, ("month",))
    again = snapshots.read_table(spark, path)
    assert [r.x for r in again.collect()] == [3]


def test_stored_copy_keeps_types_and_null_partitions(spark, tmp_path):
    path = str(tmp_path / "store" / "t")
    df = spark.createDataFrame([(1, D("2020-01-05")), (1, D("2020-01-05")), (2, None)], "x bigint, day date")
    df = df.selectExpr("x", "day", "trunc(day, 'month') AS month")
    stored = snapshots.store(df, path, ("month",))
    assert stored.schema == df.schema
    assert sorted((r.x, r.month) for r in stored.collect()) == [(1, D("2020-01-01")), (1, D("2020-01-01")), (2, None)]


def test_csv_folders_to_scores_end_to_end(spark, tmp_path):
    import csv

    from golden import MOBILITY, TAPS, ZONES
    from ridership.plans.study import Study

    # The golden rows, written as CSV files: the tap rows split over two weekly files whose
    # columns come in different orders, as published extracts may.
    taps_dir = tmp_path / "taps"
    taps_dir.mkdir()
    header = ["trafficdate", "lsoa_2011", "mode", "entryexit", "period", "n"]
    reordered = ["n", "period", "entryexit", "mode", "lsoa_2011", "trafficdate"]
    for name, cols, rows in (
        ("2019-03-04_taps.csv", header, TAPS[::2]),
        ("2019-03-11_taps.csv", reordered, TAPS[1::2]),
    ):
        with open(taps_dir / name, "w", newline="") as f:
            w = csv.writer(f)
            w.writerow(cols)
            for r in rows:
                d = dict(zip(header, r))
                w.writerow(["NA" if d[c] is None else d[c] for c in cols])
    with open(tmp_path / "zones.csv", "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["FID", "LSOA11CD", "LSOA11NM", "LAD19CD", "LAD19NM"])
        for i, (z, a) in enumerate(ZONES):
            w.writerow([i + 1, z, f"{a} {i:03d}", f"E0900000{i}", a])
    with open(tmp_path / "2020_region_mobility_report.csv", "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["sub_region_1", "sub_region_2", "date", "transit_stations_percent_change_from_baseline"])
        for r1, r2, d, t in MOBILITY:
            w.writerow([r1, r2, d, "" if t is None else int(t)])

    study = Study.from_raw(
        read_tap_csv_folder(spark, str(taps_dir)),
        read_zone_csv(spark, str(tmp_path / "zones.csv")),
        read_mobility_csv(spark, str(tmp_path / "2020_region_mobility_report.csv")),
        store_root=str(tmp_path / "store"),
    )
    by_area = {(r.series, r.area): (r.dist, r["count"], r.adj_dist) for r in study.distances().collect()}
    assert by_area[("Bus", "Barnet")] == (150.0, 3, 50.0)
    assert by_area[("Bus", "Westminster")] == (None, 2, None)
    assert study.matched.count() == 11


def test_resend_corrections_list_only_changed_groups(spark):
    """Made-up extracts: a batch sent twice with one count changed, a missing count filled
    in, the same taps split over fewer rows, one new group and one unchanged group; a batch
    sent once gives nothing."""
    from ridership.operators.batches import resend_corrections

    cols = "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint"
    first, resend, other = "2020-03-02_taps.csv", "2020-03-02_taps_resend.csv", "2020-03-09_taps.csv"
    rows = [
        (first, "2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 10),
        (first, "2020-03-03", "Z2", "Bus", "Entry/Boarding", "AM", None),
        (first, "2020-03-04", "Z3", "Bus", "Entry/Boarding", "AM", 3),
        (first, "2020-03-04", "Z3", "Bus", "Entry/Boarding", "AM", 2),
        (first, "2020-03-06", "Z6", "Bus", "Entry/Boarding", "AM", 4),
        (resend, "2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 12),
        (resend, "2020-03-03", "Z2", "Bus", "Entry/Boarding", "AM", 7),
        (resend, "2020-03-04", "Z3", "Bus", "Entry/Boarding", "AM", 5),
        (resend, "2020-03-05", "Z4", "Bus", "Entry/Boarding", "AM", 1),
        (resend, "2020-03-06", "Z6", "Bus", "Entry/Boarding", "AM", 4),
        (other, "2020-03-09", "Z1", "Bus", "Entry/Boarding", "AM", 9),
    ]
    got = {
        r.zone: (r.replaced_file, r.winning_file, r.replaced_rows, r.replaced_taps, r.winning_rows, r.winning_taps, r.taps_change)
        for r in resend_corrections(scan_tap_extracts(spark.createDataFrame(rows, cols))).collect()
    }
    assert got == {
        "Z1": (first, resend, 1, 10, 1, 12, 2),
        "Z2": (first, resend, 1, None, 1, 7, 7),
        "Z3": (first, resend, 2, 5, 1, 5, 0),
        "Z4": (first, resend, 0, None, 1, 1, 1),
    }


def test_published_lookup_keeps_its_text(spark, tmp_path):
    """Made-up names with line breaks, quotes and commas; an empty name and the text NA are text."""
    names = ['North, "Old" Town', "two\nlines", "with\r\nreturn", "", "NA", " blank ", "na"]
    quoted = ['"' + n.replace('"', '""') + '"' if set(n) & set(',"\n') else n for n in names]
    text = "LAD19NM,EXTRA,FID,LSOA11CD,LAD19CD,LSOA11NM\n" + "".join(f"{n},x,{i},Z{i},E{i},{n}\n" for i, n in enumerate(quoted))
    lookup = scan_zone_lookup(read_zone_csv(spark, _write(str(tmp_path), "zones.csv", text)))
    assert [tuple(r) for r in lookup.orderBy("fid").collect()] == [(i, f"Z{i}", n, f"E{i}", n) for i, n in enumerate(names)]
    short = _write(str(tmp_path), "short.csv", "FID,LSOA11CD,LAD19CD,LAD19NM\n1,Z1,E1,Barnet\n")
    with pytest.raises(ValueError, match="lsoa11nm"):
        read_zone_csv(spark, short)


def test_published_reports_keep_their_text(spark, tmp_path):
    """Made-up reports: columns in another order, one without a column, NA and empty measures."""
    _write(str(tmp_path), "2020_report.csv", 'date,sub_region_1,sub_region_2,parks_percent_change_from_baseline,place_id\n2020-03-02,,"a\nb",NA,NA\n2020-03-03,NA,,-5,p\n')
    _write(str(tmp_path), "2021_report.csv", "parks_percent_change_from_baseline,sub_region_2,sub_region_1,date\n,x,y,2021-03-02\n")
    rows = scan_mobility_reports(read_mobility_csv(spark, str(tmp_path))).orderBy("day").collect()
    got = [(r.source_file, r.sub_region_1, r.sub_region_2, r.place_id, r.parks) for r in rows]
    assert got == [("2020_report.csv", "", "a\nb", "NA", None), ("2020_report.csv", "NA", "", "p", -5.0), ("2021_report.csv", "y", "x", None, None)]


def test_tap_extracts_tell_empty_from_missing(spark, tmp_path):
    _write(str(tmp_path), "2020-03-02_taps.csv", 'trafficdate,lsoa_2011,mode,entryexit,period,n\n2020-03-02,NA,Bus,Entry/Boarding,"",NA\n2020-03-02,,Bus,Entry/Boarding,NA,4\n')
    got = {(r.zone, r.time_band, r.taps) for r in scan_tap_extracts(read_tap_csv_folder(spark, str(tmp_path))).collect()}
    assert got == {(None, "", None), ("", None, 4)}


def test_a_part_without_a_required_column_is_rejected(spark, tmp_path):
    """Made-up extracts in one folder; whichever part Spark takes the columns from, the part
    without counts is found."""
    full = "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint"
    row = ("2020-03-02_taps.csv", "2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 5)
    folder = str(tmp_path / "taps")
    for _ in range(3):
        spark.createDataFrame([row], full).coalesce(1).write.mode("append").parquet(folder)
    assert read_tap_table(spark, folder).count() == 3
    spark.createDataFrame([row], full).drop("period").coalesce(1).write.mode("append").parquet(folder)
    assert read_tap_table(spark, folder).count() == 4
    before = {p.name for p in (tmp_path / "taps").iterdir()}
    spark.createDataFrame([row], full).drop("n").coalesce(1).write.mode("append").parquet(folder)
    (short,) = [p.name for p in (tmp_path / "taps").iterdir() if p.name.startswith("part") and p.name not in before]
    for _ in range(3):
        with pytest.raises(ValueError, match=f"{short} lacks .*'n'"):
            read_tap_table(spark, folder)


def test_a_partitioned_table_is_written_without_sorting_its_rows(spark, store_root, monkeypatch):
    """Tasks keep a file open for each partition; the session's own settings are back afterwards."""
    names = ("spark.sql.optimizer.plannedWrite.enabled", "spark.sql.maxConcurrentOutputFileWriters")
    before, seen = [spark.conf.get(name) for name in names], []
    parquet = DataFrameWriter.parquet

    def watched(self, *args, **options):
        seen.append([spark.conf.get(name) for name in names])
        parquet(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "id % 100 as part")  # more partitions than files kept open
    stored = snapshots.store(rows, f"{store_root}/parts", ("part",))
    assert [planned for planned, _ in seen] == ["false"] and int(seen[0][1]) > 12
    assert [spark.conf.get(name) for name in names] == before
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 3000


def test_whole_number_counts_are_taken_as_they_are(spark):
    raw = spark.createDataFrame([("2020-01-06_taps.csv", "2020-01-05", "Z1", "Bus", "Exit/Alighting", 7)], "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, n int")
    taps = scan_tap_extracts(raw).select("taps")
    assert taps.first().taps == 7 and taps.schema["taps"].dataType.simpleString() == "bigint"
