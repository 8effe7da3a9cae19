"""Days on which a daily count moves to another level for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.quality import dedupe_reviews

MIN_DAYS = 28
CUT_COST = 3.0


def _cost(total: np.ndarray, days: np.ndarray) -> np.ndarray:
    """How badly one constant level explains spans with these totals (Poisson likelihood)."""
    return 2 * total * np.log(days / np.maximum(total, 1))


def cut_levels(counts: np.ndarray) -> list[int]:
    """Positions at which new levels of a daily series begin, for the lowest total cost.

    Every level has at least ``MIN_DAYS`` days, and every cut costs
    ``CUT_COST`` times the logarithm of the length of the series.
    """
    n = len(counts)
    running = np.append(0, np.cumsum(counts))
    best = np.full(n + 1, np.inf)  # of the first i days
    best[0] = 0
    begin = np.zeros(n + 1, np.int64)
    for end in range(MIN_DAYS, n + 1):
        since = np.arange(end - MIN_DAYS + 1)
        cost = best[since] + _cost(running[end] - running[since], end - since) + np.where(since > 0, CUT_COST * np.log(n), 0)
        begin[end] = np.argmin(cost)
        best[end] = cost[begin[end]]
    cuts, end = [], n
    while n >= 2 * MIN_DAYS and begin[end] > 0:
        end = begin[end]
        cuts.append(int(end))
    return cuts[::-1]


def _breaks(days: pd.DataFrame) -> pd.DataFrame:
    series = days.set_index(pd.to_datetime(days["review_date"]))["n"].sort_index().asfreq("D", fill_value=0)
    cuts = cut_levels(series.to_numpy())
    bounds = [0, *cuts, len(series)]
    levels = [series.iloc[a:b].mean() for a, b in zip(bounds, bounds[1:])]
    return pd.DataFrame(
        {
            "product_category": days["product_category"].iloc[0],
            "break_day": series.index[cuts].date,
            "daily_before": np.array(levels[:-1], float),
            "daily_after": np.array(levels[1:], float),
        }
    )


def category_break_points(reviews: DataFrame) -> DataFrame:
    """Days on which a category's daily number of reviews changes for good, with both levels.

    Reviews are counted per category and day first; a task then works on the
    days of one category, whose number does not grow with the reviews.
    """
    daily = (
        dedupe_reviews(reviews)
        .where("product_category is not null")
        .groupBy("product_category", "review_date")
        .agg(F.count("*").alias("n"))
    )
    return daily.groupBy("product_category").applyInPandas(
        _breaks, "product_category string, break_day date, daily_before double, daily_after double"
    )
