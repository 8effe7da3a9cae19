"""Break points of daily counts, against an exhaustive search over all cuts."""

from __future__ import annotations

import datetime as dt
import math
from functools import cache

import numpy as np
import pytest

from reviewlens.operators import levels
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import EDGE, full_row


def plain_cost(counts, cuts) -> float:
    bounds = [0, *cuts, len(counts)]
    cost = 3 * math.log(len(counts)) * len(cuts)
    for a, b in zip(bounds, bounds[1:]):
        total = sum(counts[a:b])
        cost += 2 * total * math.log((b - a) / total) if total else 0
    return cost


def lowest_cost(counts) -> float:
    @cache
    def best(start: int) -> float:
        """Cheapest way to explain the days from ``start`` on."""
        whole = plain_cost(counts[start:], []) if start < len(counts) else 0
        options = [whole]
        for end in range(start + 28, len(counts) - 27):
            total = sum(counts[start:end])
            level = 2 * total * math.log((end - start) / total) if total else 0
            options.append(level + 3 * math.log(len(counts)) + best(end))
        return min(options)

    return best(0)


@pytest.mark.parametrize("seed", range(4))
def test_cuts_have_the_lowest_cost(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(rng.choice([0, 1, 4, 9]), 45) for _ in range(3)])
    cuts = levels.cut_levels(counts)
    assert all(b - a >= 28 for a, b in zip([0, *cuts], [*cuts, len(counts)]))
    assert plain_cost(counts.tolist(), cuts) == pytest.approx(lowest_cost(tuple(counts.tolist())))


def test_short_and_steady_series_have_no_cut():
    assert levels.cut_levels(np.array([0] * 27 + [9] * 28)) == []
    assert levels.cut_levels(np.full(200, 3)) == []
    assert levels.cut_levels(np.array([5])) == []


def test_a_category_that_takes_off(spark):
    first = dt.date(2015, 1, 1)
    # Made-up reviews: one every tenth day for 60 days, then five a day for 40 days.
    dates = [first + dt.timedelta(i) for i in range(0, 60, 10)]
    dates += [first + dt.timedelta(60 + i // 5) for i in range(200)]
    rows = [full_row((f"R{i}", *EDGE[0][1:]), date=day) for i, day in enumerate(dates)]
    rows += rows[:50]  # copies of a review count once
    got = levels.category_break_points(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("Books", first + dt.timedelta(60), 0.1, 5.0)]
