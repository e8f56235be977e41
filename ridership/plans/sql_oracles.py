"""DuckDB statements that state what the jobs return, over views named ``tap_counts``,
``zone_lookup`` and ``mobility_reports`` (the raw tables). They are a second, independent
statement of each job, used by the tests to check the Spark plans row for row.

Each statement is self-contained: it is composed from the common table expressions below
(scan, snapshot, roll-up, periods, match, comparison), in dependency order.

DuckDB differs from Spark in a few places handled here: its ``dayofweek`` starts at 0 for
Sunday, ``regexp_replace`` needs the 'g' flag to replace every match, and integer sums are
128-bit, so they are cast back to BIGINT.
"""

from __future__ import annotations

# -- common table expressions -------------------------------------------------------------

_DAY = (
    "CAST(coalesce(try_strptime(split_part({x}, ' ', 1), '%Y-%m-%d'), "
    "try_strptime(split_part({x}, ' ', 1), '%Y/%m/%d'), "
    "try_strptime(split_part({x}, ' ', 1), '%Y%m%d')) AS DATE)"
)

_WEEK = "CAST(floor((dayofyear({d}) - 1) / 7) + 1 AS INTEGER)"
_DOW = "CAST(dayofweek({d}) + 1 AS INTEGER)"
_LABEL = "['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek({d}) + 1]"
_CHANGE = (
    "CASE WHEN {b} <> 0 THEN 100.0::DOUBLE * CAST({c} - {b} AS DOUBLE) / CAST({b} AS DOUBLE) "
    "WHEN {c} > {b} THEN 'Infinity'::DOUBLE WHEN {c} < {b} THEN '-Infinity'::DOUBLE "
    "WHEN {c} = {b} THEN 'NaN'::DOUBLE END"
)
_CLEAN = (
    "trim(regexp_replace({x}, 'City of |London Borough of |Royal Borough of ', '', 'g'), "
    "' ' || chr(9) || chr(13) || chr(10))"
)

CTE = {
    "scan": f"""scan AS (
  SELECT source_file, substr(source_file, 1, 10) AS batch, trafficdate,
         {_DAY.format(x='trafficdate')} AS day,
         lsoa_2011 AS zone, mode, entryexit AS direction, period AS time_band, CAST(n AS BIGINT) AS taps
  FROM tap_counts)""",
    "taps": """winners AS (
  SELECT batch, max(source_file) AS source_file FROM scan GROUP BY batch),
kept AS (
  SELECT s.* FROM scan s JOIN winners w ON s.batch = w.batch AND s.source_file = w.source_file),
taps AS (
  SELECT k.source_file, k.batch, k.day, k.zone, z.lad19nm AS area, k.mode, k.direction, k.time_band, k.taps
  FROM kept k LEFT JOIN zone_lookup z ON k.zone = z.lsoa11cd)""",
    "a1": """a1 AS (
  SELECT day, area, mode, direction, CAST(coalesce(sum(taps), 0) AS BIGINT) AS total,
         CAST(count(*) AS BIGINT) AS rows
  FROM taps GROUP BY day, area, mode, direction)""",
    "outages": """outages AS (
  SELECT mode, day FROM a1
  WHERE day > DATE '2020-02-14' AND mode IN ('Bus', 'Rail')
  GROUP BY mode, day HAVING NOT bool_or(direction = 'Exit/Alighting'))""",
    "current": f"""cur AS (
  SELECT day, area, mode, direction, total,
         CASE WHEN year(day) = 2020 THEN 1 ELSE 2 END AS cycle,
         {_WEEK.format(d='day')} AS week, {_DOW.format(d='day')} AS dow
  FROM a1
  WHERE day > DATE '2020-02-14' AND day NOT IN (SELECT day FROM outages WHERE mode = 'Bus')),
current AS (
  SELECT day, area, mode, direction, total, cycle, week, dow,
         CAST(cycle AS VARCHAR) || '-' || CAST(week AS VARCHAR) || '-' || CAST(dow AS VARCHAR) AS match_key
  FROM cur)""",
    "baseline": f"""windows AS (
  SELECT * FROM (VALUES (1, DATE '2019-02-15', DATE '2019-04-19'),
                        (1, DATE '2019-05-25', DATE '2019-12-31'),
                        (2, DATE '2019-01-01', DATE '2019-08-31')) w(cycle, lo, hi)),
base AS (
  SELECT c.cycle, a.day AS base_day, a.area, a.mode, a.direction, a.total AS base_total,
         {_WEEK.format(d='a.day')} AS week, {_DOW.format(d='a.day')} AS dow
  FROM a1 a, (SELECT DISTINCT cycle FROM windows) c
  WHERE EXISTS (SELECT 1 FROM windows w WHERE w.cycle = c.cycle AND a.day BETWEEN w.lo AND w.hi)
    AND a.day NOT IN (SELECT day FROM outages WHERE mode = 'Bus')),
baseline AS (
  SELECT CAST(cycle AS INTEGER) AS cycle, base_day, area, mode, direction, base_total, week, dow,
         CAST(cycle AS VARCHAR) || '-' || CAST(week AS VARCHAR) || '-' || CAST(dow AS VARCHAR) AS match_key
  FROM base)""",
    "matched": f"""matched AS (
  SELECT b.cycle, c.match_key, b.area, b.mode, b.direction, b.base_day, c.day, b.base_total, c.total,
         {_CHANGE.format(b='b.base_total', c='c.total')} AS change
  FROM baseline b JOIN current c
    ON b.cycle = c.cycle AND b.week = c.week AND b.dow = c.dow AND b.area = c.area
   AND b.mode = c.mode AND b.direction = c.direction)""",
    "combined": f"""comb AS (
  SELECT cycle, match_key, area, base_day, day, CAST(sum(base_total) AS BIGINT) AS base_total,
         CAST(sum(total) AS BIGINT) AS total
  FROM matched WHERE direction = 'Entry/Boarding'
  GROUP BY cycle, match_key, area, base_day, day),
combined AS (
  SELECT cycle, match_key, area, 'bus_rail' AS mode, 'Entry/Boarding' AS direction, base_day, day,
         base_total, total, {_CHANGE.format(b='base_total', c='total')} AS change
  FROM comb)""",
    "mob": f"""mob_clean AS (
  SELECT {_CLEAN.format(x='sub_region_2')} AS area, {_DAY.format(x='date')} AS day,
         retail_and_recreation_percent_change_from_baseline AS retail_and_recreation,
         grocery_and_pharmacy_percent_change_from_baseline AS grocery_and_pharmacy,
         parks_percent_change_from_baseline AS parks,
         transit_stations_percent_change_from_baseline AS transit_stations,
         workplaces_percent_change_from_baseline AS workplaces,
         residential_percent_change_from_baseline AS residential
  FROM mobility_reports WHERE regexp_matches(sub_region_1, 'London')),
mob AS (
  SELECT * FROM mob_clean WHERE area IS NOT NULL AND area NOT IN ('London', ''))""",
    "series": """series_all AS (
  SELECT mode AS series, area, day, base_day, cycle, change FROM matched
  WHERE direction = 'Entry/Boarding' AND mode IN ('Bus', 'Rail')
  UNION ALL
  SELECT 'bus_rail' AS series, area, day, base_day, cycle, change FROM combined),
series AS (
  SELECT * FROM series_all WHERE area IN (SELECT area FROM mob))""",
    "compare": """compare AS (
  SELECT s.series, s.area, s.day, s.base_day, s.cycle, s.change, m.transit_stations
  FROM series s LEFT JOIN mob m ON s.area = m.area AND s.day = m.day)""",
    "dist": """gaps AS (
  SELECT *, (change - transit_stations) * (change - transit_stations) AS g FROM compare
  WHERE day IS NULL OR day <> DATE '2020-12-23'),
dist AS (
  SELECT series, area, CASE WHEN count(g) = count(*) THEN sum(g) END AS dist,
         CAST(count(*) AS BIGINT) AS count
  FROM gaps GROUP BY series, area),
dist_area AS (
  SELECT series, area, dist, count, dist / count AS adj_dist FROM dist)""",
    "dist_dow": f"""gaps_d AS (
  SELECT *, (change - transit_stations) * (change - transit_stations) AS g, {_DOW.format(d='day')} AS dow
  FROM compare WHERE day IS NULL OR day <> DATE '2020-12-23'),
dist_d AS (
  SELECT series, dow, CASE WHEN count(g) = count(*) THEN sum(g) END AS dist,
         CAST(count(*) AS BIGINT) AS count
  FROM gaps_d GROUP BY series, dow),
dist_dow AS (
  SELECT series, dow, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dow] AS dow_label,
         dist, count, dist / count AS adj_dist FROM dist_d)""",
    "top": """top_rows AS (
  SELECT DISTINCT series, area, day, change FROM series
  WHERE change IS NOT NULL AND NOT isnan(change)),
top_ranked AS (
  SELECT series, area, day, change, abs(change) AS abs_change,
         CAST(rank() OVER (PARTITION BY series, area ORDER BY abs(change) DESC) AS INTEGER) AS rank
  FROM top_rows),
top AS (
  SELECT * FROM top_ranked WHERE rank <= 10)""",
    "extremes": f"""extremes AS (
  SELECT series, day, {_LABEL.format(d='day')} AS dow_label, CAST(count(*) AS BIGINT) AS count,
         sum(abs_change) AS tot_change
  FROM top GROUP BY series, day)""",
    "network": """network AS (
  SELECT day, mode, direction, coalesce(mode, 'NA') || ' ' || coalesce(direction, 'NA') AS label,
         CAST(CASE WHEN count(taps) = count(*) THEN sum(taps) END AS BIGINT) AS total,
         CAST(count(*) AS BIGINT) AS rows
  FROM taps GROUP BY day, mode, direction)""",
    "observed": """areas AS (
  SELECT DISTINCT area FROM mob),
pairs AS (
  SELECT DISTINCT a.area, z.lsoa11cd AS zone FROM areas a LEFT JOIN zone_lookup z ON z.lad19nm = a.area),
seen_zones AS (
  SELECT DISTINCT zone FROM taps WHERE zone IS NOT NULL),
observed AS (
  SELECT p.area, p.zone, (s.zone IS NOT NULL) AS seen
  FROM pairs p LEFT JOIN seen_zones s ON p.zone = s.zone)""",
    "days": """days_all AS (
  SELECT DISTINCT area, day, cycle, base_day, change, transit_stations FROM compare WHERE series = 'Bus'),
days AS (
  SELECT area, day, cycle, base_day, change, transit_stations FROM (
    SELECT *, row_number() OVER (PARTITION BY area, day ORDER BY
      CASE WHEN isnan(transit_stations) THEN NULL ELSE transit_stations END ASC NULLS LAST) AS k
    FROM days_all) WHERE k = 1)""",
    "ranked": """ranked AS (
  SELECT area, day, change, transit_stations,
         CAST(row_number() OVER (PARTITION BY area ORDER BY
           CASE WHEN isnan(change) THEN NULL ELSE change END ASC NULLS LAST, cycle, base_day, day) AS INTEGER) AS rank
  FROM days)""",
}

_ORDER = [
    "scan", "taps", "a1", "outages", "current", "baseline", "matched", "combined", "mob", "series",
    "compare", "dist", "dist_dow", "top", "extremes", "network", "observed", "days", "ranked",
]


def _sql(needs: tuple[str, ...], body: str) -> str:
    """A statement: the named expressions (and those they build on), then ``body``."""
    parts = [CTE[n] for n in _ORDER if n in needs]
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()


_TAPS = ("scan", "taps")
_A1 = _TAPS + ("a1",)
_MATCH = _A1 + ("outages", "current", "baseline", "matched")
_COMPARE = _MATCH + ("combined", "mob", "series", "compare")


def _profile(table: str, columns: list[tuple[str, str, str | None]]) -> str:
    """Column profile: one branch per (column, Spark type name, numeric expression)."""
    branches = []
    for col, type_name, num in columns:
        if num is None:
            stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {s}" for s in ("min", "q1", "median", "q3", "max", "mean"))
        else:
            v = num.format(c=col)
            stats = (
                f"CAST(min({v}) AS DOUBLE) AS min, quantile_cont({v}, 0.25) AS q1, "
                f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, "
                f"CAST(max({v}) AS DOUBLE) AS max, avg({v}) AS mean"
            )
        branches.append(
            f"SELECT '{col}' AS column_name, '{type_name}' AS type, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({col}) AS BIGINT) AS nulls, CAST(count(DISTINCT {col}) AS BIGINT) AS distinct, "
            f"{stats} FROM {table}"
        )
    return "\nUNION ALL\n".join(branches)


_DAYS_NUM = "CAST(date_diff('day', DATE '1970-01-01', {c}) AS DOUBLE)"
_NUM = "CAST({c} AS DOUBLE)"

# -- one statement per job ----------------------------------------------------------------

SCAN_TAP_EXTRACTS_SQL = _sql(("scan",), "SELECT * FROM scan")

SCAN_ZONE_LOOKUP_SQL = """
SELECT CAST(fid AS BIGINT) AS fid, lsoa11cd AS zone, lsoa11nm AS zone_name, lad19cd AS area_code, lad19nm AS area
FROM zone_lookup
""".strip()

SCAN_MOBILITY_REPORTS_SQL = f"""
SELECT source_file, country_region_code, sub_region_1, sub_region_2, place_id, {_DAY.format(x='date')} AS day,
       retail_and_recreation_percent_change_from_baseline AS retail_and_recreation,
       grocery_and_pharmacy_percent_change_from_baseline AS grocery_and_pharmacy,
       parks_percent_change_from_baseline AS parks,
       transit_stations_percent_change_from_baseline AS transit_stations,
       workplaces_percent_change_from_baseline AS workplaces,
       residential_percent_change_from_baseline AS residential
FROM mobility_reports
""".strip()

LATEST_FILE_PER_BATCH_SQL = _sql(("scan",), """
SELECT batch, max(source_file) AS file, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE source_file = mx) AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE source_file <> mx) AS BIGINT) AS rows_replaced
FROM (SELECT *, max(source_file) OVER (PARTITION BY batch) AS mx FROM scan)
GROUP BY batch
""")

RESEND_CORRECTIONS_SQL = _sql(("scan",), """
, files AS (SELECT DISTINCT batch, source_file FROM scan),
winners AS (SELECT batch, max(source_file) AS winning_file FROM files GROUP BY batch),
pairs AS (
  SELECT f.batch, f.source_file AS replaced_file, w.winning_file
  FROM files f JOIN winners w ON f.batch = w.batch WHERE f.source_file <> w.winning_file),
per_file AS (
  SELECT batch, source_file, day, zone, mode, direction, time_band, count(*) AS rows, sum(taps) AS taps
  FROM scan WHERE batch IN (SELECT batch FROM pairs)
  GROUP BY batch, source_file, day, zone, mode, direction, time_band),
r AS (
  SELECT p.batch, p.replaced_file, p.winning_file, f.day, f.zone, f.mode, f.direction, f.time_band, f.rows, f.taps
  FROM pairs p JOIN per_file f ON f.batch = p.batch AND f.source_file = p.replaced_file),
w AS (
  SELECT p.batch, p.replaced_file, p.winning_file, f.day, f.zone, f.mode, f.direction, f.time_band, f.rows, f.taps
  FROM pairs p JOIN per_file f ON f.batch = p.batch AND f.source_file = p.winning_file)
SELECT coalesce(r.batch, w.batch) AS batch, coalesce(r.replaced_file, w.replaced_file) AS replaced_file,
       coalesce(r.winning_file, w.winning_file) AS winning_file, coalesce(r.day, w.day) AS day,
       coalesce(r.zone, w.zone) AS zone, coalesce(r.mode, w.mode) AS mode,
       coalesce(r.direction, w.direction) AS direction, coalesce(r.time_band, w.time_band) AS time_band,
       CAST(coalesce(r.rows, 0) AS BIGINT) AS replaced_rows, CAST(r.taps AS BIGINT) AS replaced_taps,
       CAST(coalesce(w.rows, 0) AS BIGINT) AS winning_rows, CAST(w.taps AS BIGINT) AS winning_taps,
       CAST(coalesce(w.taps, 0) - coalesce(r.taps, 0) AS BIGINT) AS taps_change
FROM r FULL JOIN w
  ON r.batch = w.batch AND r.replaced_file = w.replaced_file AND r.day IS NOT DISTINCT FROM w.day
 AND r.zone IS NOT DISTINCT FROM w.zone AND r.mode IS NOT DISTINCT FROM w.mode
 AND r.direction IS NOT DISTINCT FROM w.direction AND r.time_band IS NOT DISTINCT FROM w.time_band
WHERE NOT (coalesce(r.rows, 0) = coalesce(w.rows, 0) AND r.taps IS NOT DISTINCT FROM w.taps)
""")

UNPARSED_TAP_DATES_SQL = _sql(("scan",), """
SELECT trafficdate, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM scan WHERE day IS NULL GROUP BY trafficdate
""")

TAP_SNAPSHOT_SQL = _sql(_TAPS, "SELECT * FROM taps")

SNAPSHOT_ROUNDTRIP_SQL = _sql(_TAPS, """
SELECT source_file, batch, day, CAST(date_trunc('month', day) AS DATE) AS month, zone, area, mode, direction,
       time_band, taps
FROM taps
""")

MOBILITY_SNAPSHOT_SQL = _sql(("mob",), "SELECT * FROM mob")

DAILY_AREA_TOTALS_SQL = _sql(_A1, "SELECT * FROM a1")

MODE_DIRECTION_TOTALS_SQL = _sql(_TAPS, """
SELECT mode, direction, CAST(CASE WHEN count(taps) = count(*) THEN sum(taps) END AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(taps) AS BIGINT) AS null_rows
FROM taps GROUP BY mode, direction
""")

DAILY_NETWORK_TOTALS_SQL = _sql(_TAPS + ("network",), "SELECT * FROM network")

ZERO_COUNT_DAYS_SQL = _sql(_TAPS + ("network",), """
SELECT DISTINCT day, mode, direction, label FROM network WHERE day IS NOT NULL AND total = 0
""")

COMPLETE_CALENDAR_SQL = _sql(_TAPS + ("network",), """
, cal AS (SELECT CAST(d AS DATE) AS day
          FROM generate_series(TIMESTAMP '2018-05-01', TIMESTAMP '2021-08-31', INTERVAL 1 DAY) t(d))
SELECT day, mode, direction, label, total, false AS absent FROM network
WHERE day BETWEEN DATE '2018-05-01' AND DATE '2021-08-31'
UNION ALL
SELECT day, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'NA NA', CAST(NULL AS BIGINT), true
FROM cal WHERE day NOT IN (SELECT day FROM network WHERE day IS NOT NULL)
""")

PRESENCE_MATRIX_SQL = _sql(_TAPS, """
SELECT mode, day,
       CAST(max(CASE WHEN direction = 'Entry/Boarding' THEN 1 ELSE 0 END) AS INTEGER) AS entry,
       CAST(max(CASE WHEN direction = 'Exit/Alighting' THEN 1 ELSE 0 END) AS INTEGER) AS exit
FROM taps WHERE day IS NOT NULL AND mode IN ('Bus', 'Rail') GROUP BY mode, day
""")

OUTAGE_DAYS_SQL = _sql(_A1 + ("outages",), "SELECT * FROM outages")

CURRENT_PERIOD_SQL = _sql(_A1 + ("outages", "current"), "SELECT * FROM current")

BASELINE_PERIOD_SQL = _sql(_A1 + ("outages", "baseline"), "SELECT * FROM baseline")

MATCHED_CHANGE_SQL = _sql(_MATCH, "SELECT * FROM matched")

ALIGN_PERIODS_SQL = _sql(_A1 + ("outages", "current", "baseline"), """
SELECT coalesce(b.cycle, c.cycle) AS cycle, coalesce(b.week, c.week) AS week, coalesce(b.dow, c.dow) AS dow,
       coalesce(b.match_key, c.match_key) AS match_key, coalesce(b.area, c.area) AS area,
       coalesce(b.mode, c.mode) AS mode, coalesce(b.direction, c.direction) AS direction,
       b.base_day, c.day, b.base_total, c.total, (b.base_day IS NOT NULL AND c.day IS NOT NULL) AS matched
FROM baseline b FULL OUTER JOIN current c
  ON b.cycle = c.cycle AND b.week = c.week AND b.dow = c.dow AND b.area IS NOT DISTINCT FROM c.area
 AND b.mode = c.mode AND b.direction = c.direction
""")

NETWORK_CHANGE_SQL = _sql(_A1 + ("outages",), f"""
, net AS (
  SELECT day, mode, direction, CAST(sum(total) AS BIGINT) AS total FROM a1 GROUP BY day, mode, direction),
net_cur AS (
  SELECT day, mode, direction, total, CASE WHEN year(day) = 2020 THEN 1 ELSE 2 END AS cycle,
         {_WEEK.format(d='day')} AS week, {_DOW.format(d='day')} AS dow
  FROM net WHERE day > DATE '2020-02-14' AND day NOT IN (SELECT day FROM outages WHERE mode = 'Bus')),
net_base AS (
  SELECT c.cycle, n.day AS base_day, n.mode, n.direction, n.total AS base_total,
         {_WEEK.format(d='n.day')} AS week, {_DOW.format(d='n.day')} AS dow
  FROM net n, (VALUES (1), (2)) c(cycle)
  WHERE ((c.cycle = 1 AND (n.day BETWEEN DATE '2019-02-15' AND DATE '2019-04-19'
                           OR n.day BETWEEN DATE '2019-05-25' AND DATE '2019-12-31'))
      OR (c.cycle = 2 AND n.day BETWEEN DATE '2019-01-01' AND DATE '2019-08-31'))
    AND n.day NOT IN (SELECT day FROM outages WHERE mode = 'Bus'))
SELECT CAST(b.cycle AS INTEGER) AS cycle,
       CAST(c.cycle AS VARCHAR) || '-' || CAST(c.week AS VARCHAR) || '-' || CAST(c.dow AS VARCHAR) AS match_key,
       b.mode, b.direction, b.base_day, c.day, b.base_total, c.total,
       {_CHANGE.format(b='b.base_total', c='c.total')} AS change
FROM net_base b JOIN net_cur c
  ON b.cycle = c.cycle AND b.week = c.week AND b.dow = c.dow AND b.mode = c.mode AND b.direction = c.direction
""")

BAND_CHANGE_SQL = _sql(_A1 + ("outages",), f"""
, band AS (
  SELECT day, time_band, mode, direction, CAST(coalesce(sum(taps), 0) AS BIGINT) AS total
  FROM kept GROUP BY day, time_band, mode, direction),
band_cur AS (
  SELECT day, time_band, mode, direction, total, CASE WHEN year(day) = 2020 THEN 1 ELSE 2 END AS cycle,
         {_WEEK.format(d='day')} AS week, {_DOW.format(d='day')} AS dow
  FROM band WHERE day > DATE '2020-02-14' AND day NOT IN (SELECT day FROM outages WHERE mode = 'Bus')),
band_base AS (
  SELECT c.cycle, n.day AS base_day, n.time_band, n.mode, n.direction, n.total AS base_total,
         {_WEEK.format(d='n.day')} AS week, {_DOW.format(d='n.day')} AS dow
  FROM band n, (VALUES (1), (2)) c(cycle)
  WHERE ((c.cycle = 1 AND (n.day BETWEEN DATE '2019-02-15' AND DATE '2019-04-19'
                           OR n.day BETWEEN DATE '2019-05-25' AND DATE '2019-12-31'))
      OR (c.cycle = 2 AND n.day BETWEEN DATE '2019-01-01' AND DATE '2019-08-31'))
    AND n.day NOT IN (SELECT day FROM outages WHERE mode = 'Bus'))
SELECT CAST(b.cycle AS INTEGER) AS cycle,
       CAST(c.cycle AS VARCHAR) || '-' || CAST(c.week AS VARCHAR) || '-' || CAST(c.dow AS VARCHAR) AS match_key,
       b.time_band, b.mode, b.direction, b.base_day, c.day, b.base_total, c.total,
       {_CHANGE.format(b='b.base_total', c='c.total')} AS change
FROM band_base b JOIN band_cur c
  ON b.cycle = c.cycle AND b.week = c.week AND b.dow = c.dow AND b.time_band IS NOT DISTINCT FROM c.time_band
 AND b.mode = c.mode AND b.direction = c.direction
""")

COMBINED_MODE_CHANGE_SQL = _sql(_MATCH + ("combined",), "SELECT * FROM combined")

COMPARE_SOURCES_SQL = _sql(_COMPARE, "SELECT * FROM compare")

DISTANCE_BY_AREA_SQL = _sql(_COMPARE + ("dist",), "SELECT * FROM dist_area")

DISTANCE_BY_AREA_SKIPPING_NULLS_SQL = _sql(_COMPARE, """
SELECT series, area, sum(g) AS dist, CAST(count(g) AS BIGINT) AS count,
       CASE WHEN count(g) > 0 THEN sum(g) / count(g) END AS adj_dist
FROM (SELECT *, (change - transit_stations) * (change - transit_stations) AS g FROM compare
      WHERE day IS NULL OR day <> DATE '2020-12-23')
GROUP BY series, area
""")

BUS_TRACKING_BY_AREA_SQL = _sql(_COMPARE + ("dist",), """
SELECT area, dist, count, adj_dist FROM dist_area WHERE series = 'Bus'
""")

_BUS_RULE_DISTANCE = _sql(_COMPARE + ("dist",), "SELECT * FROM dist_area")
# The same distances with the outage days of every checked mode removed from both periods.
_ALL_OUTAGES_DISTANCE = _BUS_RULE_DISTANCE.replace("FROM outages WHERE mode = 'Bus')", "FROM outages)")

RAIL_OUTAGE_EFFECT_SQL = f"""
SELECT coalesce(a.series, b.series) AS series, coalesce(a.area, b.area) AS area,
       a.count AS days, a.adj_dist, b.count AS days_all_outages, b.adj_dist AS adj_dist_all_outages,
       CAST(coalesce(a.count, 0) - coalesce(b.count, 0) AS BIGINT) AS days_removed
FROM ({_BUS_RULE_DISTANCE}) a FULL JOIN ({_ALL_OUTAGES_DISTANCE}) b ON a.series = b.series AND a.area = b.area
""".strip()

DISTANCE_BY_WEEKDAY_SQL = _sql(_COMPARE + ("dist_dow",), "SELECT * FROM dist_dow")

DISTANCE_SCORECARD_BY_AREA_SQL = _sql(_COMPARE + ("dist",), """
SELECT area, max(adj_dist) FILTER (WHERE series = 'bus_rail') AS dist_b_r,
       max(adj_dist) FILTER (WHERE series = 'Rail') AS dist_r,
       max(adj_dist) FILTER (WHERE series = 'Bus') AS dist_b
FROM dist_area GROUP BY area HAVING bool_or(series = 'bus_rail')
""")

DISTANCE_SCORECARD_BY_WEEKDAY_SQL = _sql(_COMPARE + ("dist_dow",), """
SELECT dow, dow_label, max(adj_dist) FILTER (WHERE series = 'bus_rail') AS dist_b_r,
       max(adj_dist) FILTER (WHERE series = 'Rail') AS dist_r,
       max(adj_dist) FILTER (WHERE series = 'Bus') AS dist_b
FROM dist_dow GROUP BY dow, dow_label HAVING bool_or(series = 'bus_rail')
""")

TOP_CHANGE_DAYS_PER_AREA_SQL = _sql(_COMPARE + ("top",), "SELECT * FROM top")

EXTREME_DAYS_SQL = _sql(_COMPARE + ("top", "extremes"), "SELECT * FROM extremes")

EXTREME_DAY_SCORECARD_SQL = _sql(_COMPARE + ("top", "extremes"), """
SELECT day, dow_label,
       max(count) FILTER (WHERE series = 'bus_rail') AS count_all,
       max(tot_change) FILTER (WHERE series = 'bus_rail') AS tot_change_a,
       max(count) FILTER (WHERE series = 'Rail') AS count_rail,
       max(tot_change) FILTER (WHERE series = 'Rail') AS tot_change_r,
       max(count) FILTER (WHERE series = 'Bus') AS count_bus,
       max(tot_change) FILTER (WHERE series = 'Bus') AS tot_change_b
FROM extremes GROUP BY day, dow_label
""")

MEASURES_LONG_SQL = _sql(_COMPARE, """
SELECT series, area, day, 'change' AS measure, change AS value FROM compare WHERE series = 'Bus'
UNION ALL
SELECT series, area, day, 'transit_stations' AS measure, transit_stations AS value FROM compare WHERE series = 'Bus'
""")

COMPARISON_SERIES_SQL = _sql(_COMPARE, """
SELECT series, area, day, strftime(day, '%b %Y') AS month, measure,
       CASE WHEN NOT isnan(value) AND value BETWEEN -110 AND 20 THEN value END AS value
FROM (
  SELECT series, area, day, 'change' AS measure, change AS value FROM compare WHERE series = 'Bus'
  UNION ALL
  SELECT series, area, day, 'transit_stations', transit_stations FROM compare WHERE series = 'Bus')
""")

RANK_BY_VALUE_SQL = _sql(_COMPARE + ("days",), """
SELECT area, measure, day, value,
       CAST(row_number() OVER (PARTITION BY area, measure ORDER BY
         CASE WHEN isnan(value) THEN NULL ELSE value END ASC NULLS LAST, cycle, base_day, day) AS INTEGER) AS rank
FROM (
  SELECT area, day, cycle, base_day, 'change' AS measure, change AS value FROM days
  UNION ALL
  SELECT area, day, cycle, base_day, 'transit_stations', transit_stations FROM days)
""")

TRANSFER_RANK_SQL = _sql(_COMPARE + ("days", "ranked"), "SELECT * FROM ranked")

STACK_RANKED_SERIES_SQL = _sql(_COMPARE + ("days", "ranked"), """
SELECT area, day, rank, 'change' AS measure, change AS value FROM ranked
UNION ALL
SELECT area, day, rank, 'transit_stations', transit_stations FROM ranked
""")

RANK_TREND_BY_AREA_SQL = _sql(_COMPARE + ("days", "ranked"), """
SELECT area, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT area, CAST(rank AS DOUBLE) AS x,
             CASE WHEN isfinite(transit_stations) THEN transit_stations END AS y FROM ranked)
GROUP BY area
""")

WEEKDAY_SEQUENCE_SQL = _sql(_MATCH, """
SELECT CAST(row_number() OVER (ORDER BY cycle, base_day, direction, mode, day) AS INTEGER) AS seq,
       day, mode, direction, change
FROM matched WHERE area = 'Kelmarsh' AND dayofweek(day) + 1 = 4
""")

DAILY_MEAN_INDEX_SQL = _sql(("mob",), """
SELECT day, CASE WHEN count(transit_stations) = count(*) THEN avg(transit_stations) END AS mean_transit,
       CAST(count(*) AS BIGINT) AS rows
FROM mob GROUP BY day
""")

PREVIEW_ROWS_SQL = _sql(("mob",), """
SELECT * FROM mob
ORDER BY area ASC NULLS LAST, day ASC NULLS LAST, retail_and_recreation ASC NULLS LAST,
         grocery_and_pharmacy ASC NULLS LAST, parks ASC NULLS LAST, transit_stations ASC NULLS LAST,
         workplaces ASC NULLS LAST, residential ASC NULLS LAST
LIMIT 6
""")

OBSERVED_ZONES_SQL = _sql(_TAPS + ("mob", "observed"), "SELECT * FROM observed")

AREA_COVERAGE_SQL = _sql(_TAPS + ("mob", "observed"), """
SELECT area, CAST(count(*) AS BIGINT) AS zones, CAST(count(*) FILTER (WHERE seen) AS BIGINT) AS present,
       100.0::DOUBLE * count(*) FILTER (WHERE seen) / count(*) AS perc
FROM observed GROUP BY area
""")

ZONES_PER_AREA_SQL = """
SELECT lad19nm AS area, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT lsoa11cd) AS BIGINT) AS zones,
       CAST(count(DISTINCT lad19cd) AS BIGINT) AS area_codes
FROM zone_lookup GROUP BY lad19nm
""".strip()

COUNT_DISTINCT_ZONES_SQL = _sql(_TAPS, """
SELECT CAST(count(DISTINCT zone) + CASE WHEN count(*) FILTER (WHERE zone IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS zones,
       CAST(count(DISTINCT zone) FILTER (WHERE area IS NULL) AS BIGINT) AS unknown_zones,
       CAST(count(*) FILTER (WHERE zone IS NULL) AS BIGINT) AS null_zone_rows
FROM taps
""")

ZONE_ROW_SHARES_SQL = _sql(_TAPS, """
, per_zone AS (SELECT zone, CAST(count(*) AS BIGINT) AS rows FROM kept GROUP BY zone),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, zone ASC NULLS FIRST) AS INTEGER) AS rank
  FROM per_zone)
SELECT rank, zone, rows, 100.0::DOUBLE * rows / (SELECT sum(rows) FROM per_zone) AS share,
       zone IN (SELECT lsoa11cd FROM zone_lookup) IS TRUE AS in_lookup
FROM top WHERE rank <= 20
""")

TAP_VALUE_LISTS_SQL = _sql(_TAPS, """
SELECT 'mode' AS column_name, mode AS value, CAST(count(*) AS BIGINT) AS rows FROM taps GROUP BY mode
UNION ALL
SELECT 'direction', direction, CAST(count(*) AS BIGINT) FROM taps GROUP BY direction
UNION ALL
SELECT 'time_band', time_band, CAST(count(*) AS BIGINT) FROM taps GROUP BY time_band
""")

CLEAN_AREA_NAMES_SQL = f"""
WITH names AS (
  SELECT sub_region_2, {_CLEAN.format(x='sub_region_2')} AS area, CAST(count(*) AS BIGINT) AS rows
  FROM mobility_reports WHERE regexp_matches(sub_region_1, 'London') GROUP BY sub_region_2)
SELECT sub_region_2, area, (area IS NULL OR area IN ('London', '')) AS dropped,
       coalesce(area IN (SELECT lad19nm FROM zone_lookup WHERE lad19nm IS NOT NULL), false) AS in_lookup, rows
FROM names
""".strip()

DATE_EXTENT_SQL = _sql(_TAPS + ("mob",), """
SELECT 'taps' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(day) AS BIGINT) AS rows_without_day,
       CASE WHEN count(*) = count(day) THEN min(day) END AS first_day,
       CASE WHEN count(*) = count(day) THEN max(day) END AS last_day
FROM taps
UNION ALL
SELECT 'mobility', CAST(count(*) AS BIGINT), CAST(count(*) - count(day) AS BIGINT),
       CASE WHEN count(*) = count(day) THEN min(day) END,
       CASE WHEN count(*) = count(day) THEN max(day) END
FROM mob
""")

PROFILE_TAP_SNAPSHOT_SQL = _sql(_TAPS, _profile("taps", [
    ("source_file", "string", None), ("batch", "string", None), ("day", "date", _DAYS_NUM),
    ("zone", "string", None), ("area", "string", None), ("mode", "string", None),
    ("direction", "string", None), ("time_band", "string", None), ("taps", "bigint", _NUM),
]))

PROFILE_MOBILITY_SNAPSHOT_SQL = _sql(("mob",), _profile("mob", [
    ("area", "string", None), ("day", "date", _DAYS_NUM),
    ("retail_and_recreation", "double", _NUM), ("grocery_and_pharmacy", "double", _NUM),
    ("parks", "double", _NUM), ("transit_stations", "double", _NUM),
    ("workplaces", "double", _NUM), ("residential", "double", _NUM),
]))

QUALITY_CHECKS_SQL = _sql(_A1 + ("outages", "mob"), """
, calendar AS (SELECT CAST(unnest(range(DATE '2018-05-01', DATE '2021-09-01', INTERVAL 1 DAY)) AS DATE) AS day),
zones AS (SELECT lsoa11cd, count(*) AS n FROM zone_lookup GROUP BY lsoa11cd),
places AS (SELECT DISTINCT area FROM mob),
cells AS (SELECT area, day, count(*) AS n, count(*) - count(transit_stations) AS gaps FROM mob GROUP BY area, day),
checks AS (
  SELECT 'day_unread' AS check_name, count(*) FILTER (WHERE day IS NULL) AS failed, count(*) AS total FROM kept
  UNION ALL SELECT 'zone_missing', count(*) FILTER (WHERE zone IS NULL), count(*) FROM kept
  UNION ALL SELECT 'zone_unknown', count(*) FILTER (WHERE zone IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM zones z WHERE z.lsoa11cd = k.zone)), count(*) FROM kept k
  UNION ALL SELECT 'taps_missing', count(*) FILTER (WHERE taps IS NULL), count(*) FROM kept
  UNION ALL SELECT 'day_absent', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.day = c.day)), count(*)
    FROM calendar c
  UNION ALL SELECT 'bus_exit_outage', count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM outages o WHERE o.mode = 'Bus' AND o.day = c.day)), count(*) FROM calendar c
  UNION ALL SELECT 'zone_repeated', count(*) FILTER (WHERE n > 1), count(*) FROM zones
  UNION ALL SELECT 'area_without_zones', count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM zone_lookup z WHERE z.lad19nm = p.area)), count(*) FROM places p
  UNION ALL SELECT 'index_repeated', count(*) FILTER (WHERE n > 1), count(*) FROM cells
  UNION ALL SELECT 'index_missing', count(*) FILTER (WHERE gaps > 0), count(*) FROM cells)
SELECT check_name, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total FROM checks
""")

ARRIVAL_COMPLETENESS_SQL = _sql(_TAPS, """
, r AS (
  SELECT day, mode, coalesce(taps, 0) AS taps, date_trunc('week', day) AS own,
         date_trunc('week', TRY_CAST(batch AS DATE)) AS came
  FROM kept WHERE day IS NOT NULL AND regexp_full_match(batch, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(batch AS DATE) IS NOT NULL),
l AS (
  SELECT day, mode, taps, greatest(date_diff('day', own, came) // 7, 0) AS lag,
         greatest(date_diff('day', own, (SELECT max(came) FROM r)) // 7, 0) AS age
  FROM r),
growth AS (
  SELECT m.mode, k.k, sum(taps) FILTER (WHERE lag <= k AND age >= k) AS upto,
         sum(taps) FILTER (WHERE lag <= k - 1 AND age >= k) AS before
  FROM (SELECT DISTINCT mode FROM l) m, range(1, (SELECT max(lag) + 1 FROM l)) k(k), l
  WHERE l.mode = m.mode GROUP BY m.mode, k.k),
d AS (SELECT day, mode, age, sum(taps) AS arrived FROM l GROUP BY day, mode, age)
SELECT day, mode, CAST(age AS INTEGER) AS age, CAST(arrived AS BIGINT) AS arrived,
       1 / coalesce(f, 1) AS completeness, arrived * coalesce(f, 1) AS expected
FROM d LEFT JOIN LATERAL (
  SELECT product(CASE WHEN before > 0 THEN upto / before ELSE 1 END) AS f FROM growth g
  WHERE g.mode = d.mode AND g.k > d.age) ON true
""")

REPEATED_DELIVERIES_SQL = _sql(_TAPS, """
, h AS (
  SELECT source_file AS f, struct_pack(day, zone, mode, direction, time_band, taps) AS r, count(*) AS n
  FROM kept GROUP BY ALL),
s AS (
  SELECT a.f, b.f AS o, sum(least(a.n, b.n)) AS shared FROM h a JOIN h b ON a.r = b.r AND a.f <> b.f GROUP BY a.f, b.f),
best AS (SELECT f, o, shared FROM s QUALIFY row_number() OVER (PARTITION BY f ORDER BY shared DESC, o) = 1),
sizes AS (SELECT f, sum(n) AS n FROM h GROUP BY f)
SELECT f AS file, CAST(n AS BIGINT) AS rows, o AS other_file, CAST(coalesce(shared, 0) AS BIGINT) AS shared,
       100.0::DOUBLE * coalesce(shared, 0) / n AS share
FROM sizes LEFT JOIN best USING (f)
""")


def oracle_statements() -> dict[str, str]:
    """Statement per job name."""
    return {
        "scan_tap_extracts": SCAN_TAP_EXTRACTS_SQL,
        "scan_zone_lookup": SCAN_ZONE_LOOKUP_SQL,
        "scan_mobility_reports": SCAN_MOBILITY_REPORTS_SQL,
        "latest_file_per_batch": LATEST_FILE_PER_BATCH_SQL,
        "unparsed_tap_dates": UNPARSED_TAP_DATES_SQL,
        "resend_corrections": RESEND_CORRECTIONS_SQL,
        "tap_snapshot": TAP_SNAPSHOT_SQL,
        "snapshot_roundtrip": SNAPSHOT_ROUNDTRIP_SQL,
        "mobility_snapshot": MOBILITY_SNAPSHOT_SQL,
        "daily_area_totals": DAILY_AREA_TOTALS_SQL,
        "mode_direction_totals": MODE_DIRECTION_TOTALS_SQL,
        "daily_network_totals": DAILY_NETWORK_TOTALS_SQL,
        "zero_count_days": ZERO_COUNT_DAYS_SQL,
        "complete_calendar": COMPLETE_CALENDAR_SQL,
        "presence_matrix": PRESENCE_MATRIX_SQL,
        "outage_days": OUTAGE_DAYS_SQL,
        "current_period": CURRENT_PERIOD_SQL,
        "baseline_period": BASELINE_PERIOD_SQL,
        "matched_change": MATCHED_CHANGE_SQL,
        "align_periods": ALIGN_PERIODS_SQL,
        "combined_mode_change": COMBINED_MODE_CHANGE_SQL,
        "network_change": NETWORK_CHANGE_SQL,
        "band_change": BAND_CHANGE_SQL,
        "compare_sources": COMPARE_SOURCES_SQL,
        "distance_by_area": DISTANCE_BY_AREA_SQL,
        "distance_by_area_skipping_nulls": DISTANCE_BY_AREA_SKIPPING_NULLS_SQL,
        "bus_tracking_by_area": BUS_TRACKING_BY_AREA_SQL,
        "distance_by_weekday": DISTANCE_BY_WEEKDAY_SQL,
        "rail_outage_effect": RAIL_OUTAGE_EFFECT_SQL,
        "distance_scorecard_by_area": DISTANCE_SCORECARD_BY_AREA_SQL,
        "distance_scorecard_by_weekday": DISTANCE_SCORECARD_BY_WEEKDAY_SQL,
        "top_change_days_per_area": TOP_CHANGE_DAYS_PER_AREA_SQL,
        "extreme_days": EXTREME_DAYS_SQL,
        "extreme_day_scorecard": EXTREME_DAY_SCORECARD_SQL,
        "measures_long": MEASURES_LONG_SQL,
        "comparison_series": COMPARISON_SERIES_SQL,
        "rank_by_value": RANK_BY_VALUE_SQL,
        "transfer_rank": TRANSFER_RANK_SQL,
        "stack_ranked_series": STACK_RANKED_SERIES_SQL,
        "rank_trend_by_area": RANK_TREND_BY_AREA_SQL,
        "weekday_sequence": WEEKDAY_SEQUENCE_SQL,
        "daily_mean_index": DAILY_MEAN_INDEX_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "observed_zones": OBSERVED_ZONES_SQL,
        "area_coverage": AREA_COVERAGE_SQL,
        "zones_per_area": ZONES_PER_AREA_SQL,
        "count_distinct_zones": COUNT_DISTINCT_ZONES_SQL,
        "tap_value_lists": TAP_VALUE_LISTS_SQL,
        "zone_row_shares": ZONE_ROW_SHARES_SQL,
        "clean_area_names": CLEAN_AREA_NAMES_SQL,
        "date_extent": DATE_EXTENT_SQL,
        "profile_tap_snapshot": PROFILE_TAP_SNAPSHOT_SQL,
        "profile_mobility_snapshot": PROFILE_MOBILITY_SNAPSHOT_SQL,
        "quality_run": QUALITY_CHECKS_SQL,
        "arrival_completeness": ARRIVAL_COMPLETENESS_SQL,
        "repeated_deliveries": REPEATED_DELIVERIES_SQL,
        "ingest_run": AREA_COVERAGE_SQL,
        "scoring_run": DISTANCE_SCORECARD_BY_AREA_SQL,
        "exploration_run": RANK_TREND_BY_AREA_SQL,
    }
