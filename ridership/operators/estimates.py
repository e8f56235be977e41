"""Whether the mobility measures can stand in for missing tap counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.settings import DEFAULT_SETTINGS, StudySettings


def fit_and_estimate(known: np.ndarray, change: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Estimates the change of the ``asked`` days from the ``known`` days' measures, a column each.

    Measures are standardised over the known days; a missing value counts as the mean, and so does
    every value of a measure that never varies. The weights are least squares with their own
    squares added to the sum, which keeps them small where measures move together."""
    present = ~np.isnan(known)
    n = present.sum(axis=0)
    mean = np.where(present, known, 0).sum(axis=0) / np.maximum(n, 1)
    spread = np.sqrt((np.where(present, known - mean, 0) ** 2).sum(axis=0) / np.maximum(n, 1))
    varies = np.array([len(np.unique(column[use])) > 1 for column, use in zip(known.T, present.T, strict=True)])

    def standard(x: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x) | ~varies, 0, (x - mean) / np.where(varies, spread, 1))

    z = standard(known)
    centre = z.mean(axis=0)
    weights = np.linalg.solve((z - centre).T @ (z - centre) + np.eye(z.shape[1]), (z - centre).T @ (change - change.mean()))
    return change.mean() + (standard(asked) - centre) @ weights


def holdout_errors(compare: DataFrame, mobility: DataFrame, measures: tuple[str, ...], settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per series, area and month: its days, and how far the estimates learned from all other
    months are off: root mean squared ``error``, mean ``bias``, and ``plain_error``, that of the
    other months' mean change. All three are null where there is no other month.

    Days are those with a finite change, each once, without the excluded days. A series of one
    area is no longer than the calendar, so each is handled in one task."""
    finite = F.col("change").isNotNull() & ~F.isnan("change") & (F.abs("change") < float("inf"))
    days = compare.where(finite & ~F.col("day").isin(*settings.excluded_days)).groupBy("series", "area", "day").agg(F.min("change").alias("change"))
    index = mobility.groupBy("area", "day").agg(*[F.avg(m).alias(m) for m in measures])

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        month = pd.to_datetime(rows["day"]).dt.to_period("M")
        x, y = rows[list(measures)].to_numpy(dtype=float), rows["change"].to_numpy(dtype=float)
        out = []
        for one in month.unique():
            own = (month == one).to_numpy()
            errors = [None, None, None]
            if not own.all():
                off = fit_and_estimate(x[~own], y[~own], x[own]) - y[own]
                errors = [np.sqrt(np.mean(off**2)), off.mean(), np.sqrt(np.mean((y[~own].mean() - y[own]) ** 2))]
            out.append([rows["series"].iloc[0], rows["area"].iloc[0], one.start_time.date(), int(own.sum()), *errors])
        return pd.DataFrame(out, columns=["series", "area", "month", "days", "error", "bias", "plain_error"])

    schema = "series string, area string, month date, days bigint, error double, bias double, plain_error double"
    return days.join(index, ["area", "day"], "left").groupBy("series", "area").applyInPandas(test, schema)
