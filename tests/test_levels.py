"""Changes of sales level against all ways to cut a short series, and planted changes."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import numpy as np

from bakehouse.operators import levels


def brute_force(units, shortest):
    """The best cuts by trying all of them, with exact squares."""
    n = len(units)
    s = sum((b - a) ** 2 for a, b in zip(units, units[1:])) / (n - 1) / 2

    def ways(start):
        yield ()
        for cut in range(start + shortest, n - shortest + 1):
            for rest in ways(cut):
                yield (cut, *rest)

    def cost(cuts):
        runs = [units[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        squares = sum(sum(Fraction(x) ** 2 for x in run) - Fraction(sum(run)) ** 2 / len(run) for run in runs)
        return round(float(squares) + 3 * math.log(n) * s * len(cuts), 7), len(cuts), cuts

    return list(min(map(cost, ways(0)))[2])


def test_cuts_equal_brute_force():
    draw = random.Random(5)
    several = 0
    for _ in range(150):
        level, units = 0, []
        while len(units) < 16:
            level = draw.choice([0, 10, 30, 60])
            units += [level + draw.randrange(3) for _ in range(draw.randrange(2, 7))]
        units = units[:16]
        want = brute_force(units, 2)
        several += len(want) > 1
        assert levels.level_cuts(np.array(units, float), 2) == want
        assert levels.level_cuts(np.array(units, float) * 2, 2) == want
    assert several > 20
    assert levels.level_cuts(np.zeros(100)) == [] and levels.level_cuts(np.arange(10.0)) == []


def test_planted_changes_are_found_and_shuffled_days_have_few(spark):
    draw, first = random.Random(6), date(2023, 1, 1)
    steady = [draw.randrange(8) for _ in range(400)]
    raised = [units + (9 if 150 <= day < 300 else 0) for day, units in enumerate(steady)]
    shuffled = draw.sample(raised, len(raised))
    rows = [(p, first + timedelta(day), u) for p, s in enumerate((steady, raised, shuffled)) for day, u in enumerate(s) if u]
    # Left out: no product, no date, a date outside the calendar.
    rows += [(None, first, 500), (1, None, 500), (1, date(2022, 12, 31), 500)]
    daily = spark.createDataFrame(rows, "product_id long, sale_date date, units long")
    last = str(first + timedelta(399))
    got = levels.level_changes(daily, str(first), last).orderBy("change_date").collect()
    assert [(r["product_id"], r["change_date"]) for r in got] == [(1, first + timedelta(150)), (1, first + timedelta(300))]
    assert abs(got[0]["level_before"] - sum(raised[:150]) / 150) < 1e-9
    assert abs(got[0]["level_after"] - sum(raised[150:300]) / 150) < 1e-9
    assert levels.level_changes(daily.limit(0), str(first), last).count() == 0
