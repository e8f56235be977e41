"""Days on which a series moves to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run of values that counts as a level.
LEAST_RUN = 7
# How much a further level has to explain, in units of the series' day-to-day variance.
PENALTY = 10


def best_cuts(values: np.ndarray, least_run: int = LEAST_RUN, penalty: float = PENALTY) -> list[int]:
    """Where to cut a sequence into runs, so that the squared differences from the runs' means
    plus a price per cut are smallest. The price is ``penalty`` times half the mean squared
    difference of neighbours times the logarithm of the length. Of equally good ways the one
    with fewest cuts is taken, then the one whose first differing cut is earlier.

    Solved from the end: the best way to cut what follows each place is known before the place
    is looked at, and all next cuts are compared at once."""
    n = len(values)
    if n < 2 * least_run or np.ptp(values) == 0:
        return []
    values = values - values.mean()
    price = penalty * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    close = 1e-9 * squares[-1]
    cost = np.full(n + 1, np.inf)
    cost[n], cuts, following = -price, np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - least_run, -1, -1):
        ends = np.append(np.arange(start + least_run, n - least_run + 1), n)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + price + cost[ends]
        good = ends[total <= total.min() + close]
        following[start] = good[np.lexsort((good, cuts[good]))[0]]
        cost[start], cuts[start] = total.min(), cuts[following[start]] + 1
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def level_shifts(series: DataFrame, least_run: int = LEAST_RUN, penalty: float = PENALTY) -> DataFrame:
    """Per series, area and measure, the days on which a new level begins, with the means of the
    runs before and after. ``series`` has series, area, measure, day and value; rows without a day
    or value are left out and a repeated day counts once, with its mean.

    A sequence is no longer than the calendar, so each one is cut in one task."""
    keys = ["series", "area", "measure"]
    daily = series.where("day is not null and value is not null").groupBy(*keys, "day").agg(F.avg("value").alias("value"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values = rows["value"].to_numpy()
        at = [0, *best_cuts(values, least_run, penalty), len(values)]
        means = [values[a:b].mean() for a, b in zip(at[:-1], at[1:], strict=True)]
        out = rows.iloc[at[1:-1]][[*keys, "day"]]
        return out.assign(before=means[:-1], after=means[1:])

    return daily.groupBy(*keys).applyInPandas(cut, "series string, area string, measure string, day date, before double, after double")
