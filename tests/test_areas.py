"""Connected areas against a plain walk over small made-up grids."""

import numpy as np
import pytest

from slidekit.operators.areas import connected_areas, smallest_linked


def _walk(cells):
    """Smallest key in reach of each (slide, y, x)."""
    found = {}
    for start in sorted(cells, key=cells.get):
        if start in found:
            continue
        found[start], waiting = cells[start], [start]
        while waiting:
            s, y, x = waiting.pop()
            for near in ((s, y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)):
                if near in cells and near not in found:
                    found[near] = cells[start]
                    waiting.append(near)
    return found


def test_areas_equal_a_plain_walk(spark):
    rng = np.random.default_rng(3)
    spots = [("noise", int(y), int(x)) for y, x in np.argwhere(rng.random((30, 30)) < 0.3)]
    # One line that winds through all tiles, and a lone cell.
    spots += [("line", y, x) for y in range(0, 24, 2) for x in range(24)]
    spots += [("line", y, 23 if y % 4 == 1 else 0) for y in range(1, 23, 2)] + [("lone", -3, 5)]
    cells = dict(zip(spots, map(int, rng.permutation(len(spots)))))
    df = spark.createDataFrame([(k, *spot) for spot, k in cells.items()], "pixel_id long, slide_id string, y int, x int")
    got = {(r.slide_id, r.y, r.x): r.area_id for r in connected_areas(df, tile=4).collect()}
    assert got == _walk(cells)
    assert len({v for k, v in got.items() if k[0] == "line"}) == 1


def test_long_chain_and_repeated_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 4), (7, 7), (300, 301)], "a long, b long")
    assert {r.node: r.root for r in smallest_linked(links).collect()} == {i: 0 for i in range(1, 201)} | {301: 300}


def test_no_cells(spark):
    none = spark.createDataFrame([], "pixel_id long, slide_id string, y int, x int")
    assert connected_areas(none).count() == 0
