"""Distance from each pixel to the nearest one of the other kind, exact at any range.

The squared distance splits into a part along columns and one along rows.  The first pass looks along each column of
an image, the second along each row, so a task holds one line of an image at a time, never a whole image."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAR = np.iinfo(np.int32).max
BLOCK = 256


def steps_to_nearest(places: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Steps from each place to the nearest of the ``marked`` ones on the same line (:data:`FAR` if there is none)."""
    if not len(marked):
        return np.full(len(places), FAR, np.int64)
    marked = np.sort(marked)
    after = np.searchsorted(marked, places).clip(0, len(marked) - 1)
    return np.minimum(np.abs(places - marked[after]), np.abs(places - marked[np.maximum(after - 1, 0)]))


def to_other_kind(cells: DataFrame, kind: str, group: str = "slide_id", out: str = "squared_steps") -> DataFrame:
    """Adds ``out``, the squared distance in grid steps to the nearest cell of the group whose boolean ``kind``
    differs.  ``cells`` has one row per (group, x, y); groups of one kind have no rows in the result."""
    name = cells.schema[group].dataType.simpleString()
    spans = cells.groupBy(group).agg(F.min("y").alias("first"), F.max("y").alias("last"))
    places = cells.select(group, "y", "x", F.col(kind).alias("kind"))

    def column(rows: pa.Table) -> pa.Table:
        y, marked = rows["y"].to_numpy().astype(np.int64), rows["kind"].to_numpy()
        every = np.arange(rows["first"][0].as_py(), rows["last"][0].as_py() + 1)
        return pa.table({group: pa.array([rows[group][0].as_py()] * len(every), rows.schema.field(group).type),
                         "y": pa.array(every, pa.int32()),
                         "x": pa.array(np.full(len(every), rows["x"][0].as_py()), pa.int32()),
                         "to_true": steps_to_nearest(every, y[marked]), "to_false": steps_to_nearest(every, y[~marked])})

    def row(rows: pa.Table) -> pa.Table:
        x, marked = rows["x"].to_numpy().astype(np.int64), rows["kind"].to_numpy(zero_copy_only=False)
        found = []
        for value, other in ((True, "to_false"), (False, "to_true")):
            up = rows[other].to_numpy()
            near, mine = up < FAR, x[marked == value]
            for i in range(0, len(mine) if near.any() else 0, BLOCK):
                part = mine[i:i + BLOCK]
                found.append((part, ((part[:, None] - x[near]) ** 2 + up[near] ** 2).min(1)))
        xs, squares = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.table({group: pa.array([rows[group][0].as_py()] * len(xs), rows.schema.field(group).type),
                         "y": pa.array(np.full(len(xs), rows["y"][0].as_py()), pa.int32()),
                         "x": pa.array(xs, pa.int32()), out: pa.array(squares, pa.int64())})

    columns = places.join(spans, group).groupBy(group, "x").applyInArrow(
        column, f"{group} {name}, y int, x int, to_true long, to_false long")
    lines = columns.join(places, [group, "y", "x"], "left").groupBy(group, "y").applyInArrow(
        row, f"{group} {name}, y int, x int, {out} long")
    return cells.join(lines, [group, "y", "x"])
