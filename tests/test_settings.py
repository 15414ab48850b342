"""Every model kind runs end to end from a settings map."""

import pytest

from slidekit.plans.settings import KINDS, run_job
from slidekit.session import scratch_dir

SHORT = {
    "linear": {"epochs": 3}, "mlp_regression": {"max_epochs": 2, "lr": 0.05},
    "reduced_mlp_regression": {"max_epochs": 2, "components": 4, "unmix": False, "method": "pca"},
    "mlp_classification": {"max_epochs": 2, "threshold": 0.0}, "boosted_trees": {"max_rounds": 2, "depth": 3},
    "spatial": {"epochs": 1, "n_components": 3, "max_ica_iter": 2}}


@pytest.mark.parametrize("kind", sorted(KINDS))
def test_each_kind_runs_with_changed_options(spark, data_dir, kind):
    store = scratch_dir(spark, "test-settings")
    scored = run_job(spark, {"kind": kind, "data": f"{data_dir}/sf0.001", "store": store, **SHORT[kind]})
    assert scored.count() == scored.select("pixel_id").distinct().count() > 0
    if kind != "reduced_mlp_regression":
        coverage = spark.read.parquet(f"{store}/scoring/coverage").agg({"n_predicted": "sum"}).first()[0]
        assert coverage == scored.count()


def test_options_of_another_kind_are_rejected(spark):
    with pytest.raises(ValueError, match="components"):
        run_job(spark, {"kind": "linear", "data": "unused", "components": 4})
    with pytest.raises(ValueError, match="kind must be"):
        run_job(spark, {"kind": "other", "data": "unused"})
