"""Days on which a product's daily sales settle on a higher or lower level.

Daily units are summed by Spark, then each product's series is cut into runs of steady sales by
dynamic programming. A series has one number for each day of the calendar, whatever the number of
sales, so a product that holds a third of all lines takes no longer than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 28
LEVEL_SCHEMA = "product_id bigint, change_date date, level_before double, level_after double"


def level_cuts(units: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where to cut a series so that its cost is least.

    The cost is the sum of squared differences from the mean of each run, plus 3 ln(n) s for each cut,
    with s half the mean squared difference between neighbours. Runs have at least ``shortest``
    values. Of equal costs the one with fewest cuts counts, then the one that cuts earliest.
    """
    n = len(units)
    if n < 2 * shortest:
        return []
    x = units - units.mean()
    penalty = 3 * math.log(n) * np.mean(np.diff(units) ** 2) / 2
    total, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    rounding = 1e-10 * squares[-1]
    # Least cost and number of cuts of the series from i on, and where its first run ends.
    cost, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        run = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        rest = np.append(cost[ends[:-1]] + penalty, 0.0)
        number = np.append(cuts[ends[:-1]] + 1, 0)
        costs = run + rest
        least = np.flatnonzero(costs <= costs.min() + rounding)
        best = least[np.argmin(number[least])]
        cost[i], cuts[i], end[i] = costs[best], number[best], ends[best]
    found, at = [], int(end[0])
    while at < n:
        found.append(at)
        at = int(end[at])
    return found


def level_changes(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Changes of level in each product's daily units from date ``first`` to ``last``.

    ``daily`` has at most one row for a product and sale_date; days without a row count as 0.
    """
    days = pd.date_range(first, last)

    def changes(series: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for products in series:
            for product, places, units in zip(products["product_id"], products["days"], products["units"]):
                values = np.zeros(len(days))
                values[places] = units
                bounds = [0, *level_cuts(values), len(days)]
                levels = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
                yield pd.DataFrame(
                    {
                        "product_id": product,
                        "change_date": days[bounds[1:-1]].date,
                        "level_before": levels[:-1],
                        "level_after": levels[1:],
                    }
                )

    within = daily.filter(F.col("product_id").isNotNull() & F.col("sale_date").between(F.lit(first), F.lit(last)))
    series = within.groupBy("product_id").agg(
        # One list of pairs keeps days and units together.
        F.collect_list(F.struct(F.date_diff("sale_date", F.lit(first)).alias("day"), F.col("units").cast("double").alias("units"))).alias("_s")
    )
    return series.select("product_id", F.col("_s.day").alias("days"), F.col("_s.units").alias("units")).mapInPandas(changes, LEVEL_SCHEMA)
