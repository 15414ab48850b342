"""Distances between two kinds of pixels against all pairs of small made-up grids."""

import os

import numpy as np
import pandas as pd

from slidekit.operators.distance import to_other_kind

SCHEMA = "slide_id string, y int, x int, lesion boolean"


def _nearest(cells: pd.DataFrame) -> list[int]:
    found = []
    for r in cells.itertuples():
        other = cells[(cells.slide_id == r.slide_id) & (cells.lesion != r.lesion)]
        found.append(((other.x - r.x) ** 2 + (other.y - r.y) ** 2).min())
    return found


def test_distance_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{s}", int(y) - 4, int(x), bool(rng.random() < share)) for s, share in ((0, 0.5), (1, 0.03))
            for y, x in np.argwhere(rng.random((25, 31)) < 0.4)]
    cells = to_other_kind(spark.createDataFrame(rows, SCHEMA), "lesion").toPandas()
    assert len(cells) == len(rows)
    assert cells.squared_steps.tolist() == _nearest(cells)


def test_groups_of_one_kind_and_no_cells(spark):
    rows = [("one", 0, x, True) for x in range(5)] + [("two", 0, 0, True), ("two", 3, 4, False)]
    got = to_other_kind(spark.createDataFrame(rows, SCHEMA), "lesion").collect()
    assert [(r.slide_id, r.squared_steps) for r in got] == [("two", 25)] * 2
    assert to_other_kind(spark.createDataFrame([], SCHEMA), "lesion").count() == 0
