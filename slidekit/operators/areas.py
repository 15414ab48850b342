"""Connected areas of pixels: cells that touch along an edge or at a corner belong together.

Each tile is labelled on its own inside a task.  Only pieces that meet across a tile border are then linked by joins,
so an area of any size or shape is found without being gathered in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half of the eight directions; the other half are the same pairs seen from the other cell.
FORWARD = ((0, 1), (1, -1), (1, 0), (1, 1))


def smallest_in_reach(keys: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each cell the smallest key among all cells that it is connected with."""
    none = np.iinfo(np.int64).max
    grid = np.full((np.ptp(y) + 3, np.ptp(x) + 3), none)
    at = y - y.min() + 1, x - x.min() + 1
    grid[at] = keys
    while True:
        rows = np.minimum(np.minimum(grid[:-2], grid[1:-1]), grid[2:])
        near = np.full_like(grid, none)
        near[1:-1, 1:-1] = np.minimum(np.minimum(rows[:, :-2], rows[:, 1:-1]), rows[:, 2:])
        if (near[at] == grid[at]).all():
            return grid[at]
        grid[at] = near[at]


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node, root`` for all nodes of ``links`` (a, b) but the roots: the smallest node that links lead to.

    Links are rewired to ever smaller nodes until each leads to its root, which takes few rounds even for long chains.
    Every round is checkpointed."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = links.checkpoint(), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        # Larger neighbours of a node move to its smallest neighbour, or to itself if it is smaller.
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # A node and its smaller neighbours move to the smallest of these.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a"))
                                               .alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", "low")).distinct().checkpoint()


def connected_areas(cells: DataFrame, tile: int = 64, group: str = "slide_id", key: str = "pixel_id",
                    out: str = "area_id") -> DataFrame:
    """Adds ``out``, the smallest ``key`` of the cell's connected area.  ``cells`` has one row per (group, x, y)."""
    kind = cells.schema[group].dataType.simpleString()

    def label(rows: pa.Table) -> pa.Table:
        keys, y, x = (rows[c].to_numpy() for c in (key, "y", "x"))
        return rows.select([group, "y", "x"]).append_column("piece", pa.array(smallest_in_reach(keys, y, x)))

    def of(c):
        return F.floor(F.col(c) / tile)

    pieces = cells.select(group, F.col("y").cast("int"), F.col("x").cast("int"), F.col(key).cast("long")).groupBy(
        group, of("y"), of("x")).applyInArrow(label, f"{group} {kind}, y int, x int, piece long").checkpoint()
    steps = F.array(*[F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x")) for dy, dx in FORWARD])
    across = pieces.select(group, F.col("piece").alias("a"), of("y").alias("ty"), of("x").alias("tx"),
                           F.explode(steps).alias("to")).filter(
        (F.floor(F.col("to.y") / tile) != F.col("ty")) | (F.floor(F.col("to.x") / tile) != F.col("tx")))
    links = across.select(group, "a", F.col("to.y").alias("y"), F.col("to.x").alias("x")).join(
        pieces.withColumnRenamed("piece", "b"), [group, "y", "x"]).select("a", "b")
    roots = smallest_linked(links)
    found = pieces.join(roots, F.col("piece") == F.col("node"), "left").select(
        group, "y", "x", F.coalesce("root", "piece").alias(out))
    return cells.join(found, [group, "y", "x"])
