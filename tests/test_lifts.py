"""The lift by markdowns against a dense least-squares solution, on made-up sales."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.operators.lifts import markdown_lift


def dense_lift(rows):
    """The lift with one column for each store and week, None if it isn't unique."""
    stores, weeks = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    x = np.zeros((len(rows), 1 + len(stores) + len(weeks)))
    for i, r in enumerate(rows):
        x[i, 0] = r[4]
        x[i, 1 + stores.index(r[1])] = x[i, 1 + len(stores) + weeks.index(r[2])] = 1
    if np.linalg.matrix_rank(x) == np.linalg.matrix_rank(x[:, 1:]):
        return None
    return np.linalg.lstsq(x, np.array([r[3] for r in rows]), rcond=None)[0][0]


def test_lift_equals_the_dense_solution(spark):
    draw = random.Random(3)
    rows = []
    for dept, stores, markdown in [
            (1, 9, lambda s, w: draw.randint(0, 900)), (2, 1, lambda s, w: draw.randint(0, 900)),
            (3, 5, lambda s, w: 10 * w), (4, 5, lambda s, w: 70 * s + 10 * w), (5, 6, lambda s, w: 0),
            (6, 40, lambda s, w: draw.randint(0, 900) if s % 3 else 0)]:
        # Stores miss weeks, and the two halves of department 6 share none.
        rows += [(dept, s, w, 100 * s + 3 * w + draw.randint(0, 500), markdown(s, w)) for s in range(stores)
                 for w in range(25) if draw.random() < 0.7 and (dept < 6 or (s < 20) == (w < 12))]
    fact = spark.createDataFrame(rows, "dept long, store long, week int, sales int, markdown int").selectExpr(
        "dept as dept_id", "store as store_id", "date_add(date'2022-01-07', 7 * week) as store_date",
        "cast(sales as decimal(10,2)) as store_weekly_sales", "cast(markdown as decimal(15,2)) as markdown1",
        *[f"cast(null as decimal(15,2)) as markdown{i}" for i in range(2, 6)])
    got = {r.dept_id: r for r in markdown_lift(fact).collect()}
    for dept in range(1, 7):
        own = [r for r in rows if r[0] == dept]
        expected = dense_lift(own)
        assert got[dept].lift == (None if expected is None else pytest.approx(expected, rel=1e-8))
        assert (got[dept].n_rows, got[dept].n_stores) == (len(own), len({r[1] for r in own}))
    assert [d for d in got if got[d].lift is None] and got[1].lift is not None
    assert markdown_lift(fact.where(F.lit(False))).count() == 0
