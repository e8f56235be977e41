"""A small study, checkable by hand, written as the three raw tables.

The rows are made up for the tests; the area names only echo the study region. They pin
the week rule, null and zero counts, zero baselines, ties and the one-to-many lookup.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ZONES = [
    # lsoa11cd, lad19nm
    ("Z1", "Barnet"),
    ("Z2", "Barnet"),
    ("Z3", "Barnet"),
    ("Z4", "Westminster"),
    ("Z5", "City of London"),
    ("Z6", "Watford"),
]

# trafficdate, lsoa_2011, mode, entryexit, period, n (None is a missing count)
TAPS = [
    ("2019-03-04", "Z1", "Bus", "Entry/Boarding", "AM", 60),
    ("2019-03-04", "Z2", "Bus", "Entry/Boarding", "PM", 40),
    ("2019-03-04", "Z1", "Bus", "Entry/Boarding", "PM", None),
    ("2020-03-02", "Z1", "Bus", "Entry/Boarding", "AM", 50),
    ("2021-03-01", "Z1", "Bus", "Entry/Boarding", "AM", 25),
    ("2019-02-26", "Z1", "Bus", "Entry/Boarding", "AM", 200),
    ("2020-03-03", "Z1", "Bus", "Entry/Boarding", "AM", 100),
    ("2019-03-07", "Z1", "Bus", "Entry/Boarding", "AM", 100),
    ("2020-03-05", "Z1", "Bus", "Entry/Boarding", "AM", 10),
    ("2019-12-25", "Z1", "Bus", "Entry/Boarding", "AM", 10),
    ("2020-12-23", "Z1", "Bus", "Entry/Boarding", "AM", 40),
    ("2019-03-04", "Z1", "Rail", "Entry/Boarding", "AM", 300),
    ("2020-03-02", "Z1", "Rail", "Entry/Boarding", "AM", 30),
    ("2019-03-07", "Z1", "Rail", "Entry/Boarding", "AM", 100),
    ("2020-03-05", "Z1", "Rail", "Entry/Boarding", "AM", 50),
    ("2019-03-04", "Z4", "Bus", "Entry/Boarding", "AM", 400),
    ("2020-03-02", "Z4", "Bus", "Entry/Boarding", "AM", 100),
    ("2019-02-26", "Z4", "Bus", "Entry/Boarding", "AM", 100),
    ("2020-03-03", "Z4", "Bus", "Entry/Boarding", "AM", 80),
    ("2019-03-04", "Z6", "Bus", "Entry/Boarding", "AM", 10),
    ("2020-03-02", "Z6", "Bus", "Entry/Boarding", "AM", 5),
    ("2019-03-04", "Z9", "Bus", "Entry/Boarding", "AM", 7),
    ("2020-03-02", "Z9", "Bus", "Entry/Boarding", "AM", 7),
    ("2019-03-04", "Z1", "Bus", "Exit/Alighting", "AM", 0),
    ("2020-03-02", "Z1", "Bus", "Exit/Alighting", "AM", 5),
    ("2021-03-01", "Z1", "Bus", "Exit/Alighting", "AM", 1),
    ("2019-02-26", "Z1", "Bus", "Exit/Alighting", "AM", None),
    ("2020-03-03", "Z1", "Bus", "Exit/Alighting", "AM", 0),
    ("2020-12-23", "Z1", "Bus", "Exit/Alighting", "AM", 1),
]

# sub_region_1, sub_region_2, date, transit_stations (None is missing)
MOBILITY = [
    ("Greater London", "London Borough of Barnet", "2020-03-02", -40.0),
    ("Greater London", "London Borough of Barnet", "2020-03-03", -45.0),
    ("Greater London", "London Borough of Barnet", "2020-12-23", -60.0),
    ("Greater London", "London Borough of Barnet", "2021-03-01", -70.0),
    ("Greater London", "City of Westminster", "2020-03-02", -71.0),
    ("Greater London", "City of Westminster", "2020-03-03", None),
    ("Greater London", "Royal Borough of Greenwich", "2020-03-02", -30.0),
    ("Greater London", "City of London", "2020-03-02", -80.0),
    ("Greater London", "", "2020-03-02", -55.0),
    ("Hertfordshire", "Watford", "2020-03-02", -20.0),
]


def write_golden_tables(spark: SparkSession, folder: str) -> str:
    """Writes the three raw tables as Parquet under ``folder``; returns the folder."""
    spark.createDataFrame(
        [("2019-03-04_taps.csv",) + row for row in TAPS],
        "source_file string, trafficdate string, lsoa_2011 string, mode string, entryexit string, period string, n bigint",
    ).write.parquet(f"{folder}/tap_counts.parquet")
    spark.createDataFrame(
        [(i + 1, z, f"{a} {i:03d}", f"E0900000{i}", a) for i, (z, a) in enumerate(ZONES)],
        "fid bigint, lsoa11cd string, lsoa11nm string, lad19cd string, lad19nm string",
    ).write.parquet(f"{folder}/zone_lookup.parquet")
    spark.createDataFrame(
        [("GB", "United Kingdom", r1, r2, "", "", f"P{i}", d, t, "2020_region_mobility_report.csv") for i, (r1, r2, d, t) in enumerate(MOBILITY)],
        "country_region_code string, country_region string, sub_region_1 string, sub_region_2 string, "
        "metro_area string, iso_3166_2_code string, place_id string, date string, "
        "transit_stations_percent_change_from_baseline double, source_file string",
    ).write.parquet(f"{folder}/mobility_reports.parquet")
    return folder
