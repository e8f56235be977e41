"""Jobs see the files that are there when they start, and input is never lost silently. All
rows are made up."""

from __future__ import annotations

import gzip

from ridership.functions.text import clean_column_names
from ridership.plans import Study
from ridership.sources import read_tap_csv_folder, snapshots
from ridership.sources.taps import scan_tap_extracts, unreadable_counts
from ridership.streaming import RAW_TAP_SCHEMA


def _row(file, day, taps):
    return (file, day, "Z1", "Bus", "Entry/Boarding", "AM", taps)


def _add(spark, folder, rows):
    spark.createDataFrame(rows, RAW_TAP_SCHEMA).write.mode("append").parquet(f"{folder}/tap_counts.parquet")


def test_new_weeks_and_resends_are_seen_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path)
    lookup = [(1, "Z1", "a", "E1", "Barnet")]
    spark.createDataFrame(lookup, "fid bigint, lsoa11cd string, lsoa11nm string, lad19cd string, lad19nm string").write.parquet(
        f"{folder}/zone_lookup.parquet"
    )
    _add(spark, folder, [_row("2020-03-02_taps.csv", "2020-03-02", 10)])
    assert [r.taps for r in Study(spark, folder).write_tap_snapshot().collect()] == [10]
    _add(spark, folder, [_row("2020-03-02_taps_resend.csv", "2020-03-02", 12), _row("2020-03-09_taps.csv", "2020-03-09", 7)])
    study = Study(spark, folder)
    assert sorted(r.taps for r in study.write_tap_snapshot().collect()) == [7, 12]
    assert sorted(r.total for r in Study(spark, folder).rollup.collect()) == [7, 12]


def test_a_stored_table_is_read_back_as_written_when_another_run_commits(spark, store_root, monkeypatch):
    path = f"{store_root}/t"
    write = snapshots.write_table

    def overtaken(df, *args):
        version = write(df, *args)
        write(spark.range(5), path)
        return version

    monkeypatch.setattr(snapshots, "write_table", overtaken)
    assert snapshots.store(spark.range(2), path).count() == 2


def test_snapshots_of_two_folders_are_kept_apart(spark, store_root):
    assert Study(spark, "/a", store_root=store_root).path("t") != Study(spark, "/b", store_root=store_root).path("t")


def test_csv_names_counts_and_quotes(spark, tmp_path):
    header = "trafficdate,lsoa_2011,mode,entryexit,period,n\n"
    (tmp_path / "2020-03-02_taps.CSV").write_text(header + '2020-03-02,"Z ""x"" 2",Bus,Entry,AM,5.0\n')
    with gzip.open(tmp_path / "2020-03-09_taps.csv.gz", "wt") as out:
        out.write(header + "2020-03-09,Z1,Bus,Entry,AM,about 3\n")
    raw = read_tap_csv_folder(spark, str(tmp_path))
    assert sorted((r.zone, r.taps) for r in scan_tap_extracts(raw).collect()) == [('Z "x" 2', 5), ("Z1", None)]
    assert [tuple(r) for r in unreadable_counts(raw).collect()] == [("2020-03-09_taps.csv.gz", "about 3", 1)]


def test_cleaned_headers_are_unique():
    assert clean_column_names(["a", "a_2", "a"]) == ["a", "a_2", "a_3"]
    assert clean_column_names(["a", "a", "a_2"]) == ["a", "a_3", "a_2"]
