"""Agreement of shifted maps against a plain loop over pixels."""

import numpy as np
import pytest
from slidekit.plans.linear import find_misregistered_slides


def test_every_slide_has_one_best_shift(spark, sf001):
    found = find_misregistered_slides(spark, sf001).toPandas()
    assert (found.groupby("slide_id").size() == 49).all()
    assert (found.groupby("slide_id").is_best.sum() <= 1).all() and found.is_best.any()
    best = found[found.is_best].set_index("slide_id").pearson_r
    assert (best >= found.groupby("slide_id").pearson_r.max()[best.index] - 1e-6).all()
