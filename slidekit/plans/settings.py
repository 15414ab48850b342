"""Settings-driven runs: one flat settings map names a model kind and its options, and the run prepares, fits,
scores and reports for that kind end to end.

``kind`` is one of :data:`KINDS`, ``data`` the folder of the tables and ``store`` the folder for models and reports
(default: a fresh one below the shared checkpoint folder).  All other keys are options of that kind: the parameters
of its training and scoring jobs and, for perceptrons, the fields of :class:`TrainConfig`.  Keys that the kind does
not have are rejected."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from slidekit.models.trainer import TrainConfig
from slidekit.plans import models, reduced, spatial_model, trees
from slidekit.session import scratch_dir


@dataclass(frozen=True)
class Kind:
    """A training job, the scoring job that follows (None if training scores too), and the network's settings."""

    train: Callable
    score: Callable | None
    network: TrainConfig | None = None

    def options(self) -> dict[str, set[str]]:
        """Names of the options by what takes them: ``train``, ``score`` or ``network``."""
        found = {part: set(inspect.signature(job).parameters) - {"spark", "root", "store", "config"}
                 for part, job in (("train", self.train), ("score", self.score)) if job}
        return found | ({"network": {f.name for f in fields(TrainConfig)}} if self.network else {})


KINDS = {
    "linear": Kind(models.train_linear_density_model, models.score_linear_density_model),
    "mlp_regression": Kind(models.train_mlp_density_regressor, models.score_mlp_density_regressor,
                           models.MLP_REGRESSOR),
    "reduced_mlp_regression": Kind(reduced.train_reduced_density_regressor, None, models.MLP_REGRESSOR),
    "mlp_classification": Kind(models.train_mlp_high_density_classifier, models.score_mlp_high_density_classifier,
                               models.CLASSIFIER),
    "boosted_trees": Kind(trees.train_boosted_tree_density_model, trees.score_boosted_tree_density_model),
    "spatial": Kind(spatial_model.train_spatial_density_model, spatial_model.score_spatial_density_model),
}


def load_settings(path: str) -> dict:
    """A settings map from a YAML or JSON file."""
    with open(path) as f:
        text = f.read()
    if path.endswith((".yaml", ".yml")):
        import yaml

        return dict(yaml.safe_load(text))
    return dict(json.loads(text))


def run_job(spark: SparkSession, settings: dict) -> DataFrame:
    """Runs the named kind end to end and returns its scored rows."""
    name = settings.get("kind")
    if name not in KINDS:
        raise ValueError(f"kind must be one of {sorted(KINDS)}, not {name!r}")
    kind, given = KINDS[name], {k: v for k, v in settings.items() if k not in ("kind", "data", "store")}
    options = kind.options()
    unknown = set(given) - set().union(*options.values())
    if unknown:
        raise ValueError(f"unknown settings {sorted(unknown)}; {name} has {sorted(set().union(*options.values()))}")
    parts = {part: {k: v for k, v in given.items() if k in names} for part, names in options.items()}
    if kind.network:
        parts["train"]["config"] = replace(kind.network, **parts["network"])
    store = settings.get("store") or scratch_dir(spark, name)
    trained = kind.train(spark, settings["data"], store, **parts["train"])
    return kind.score(spark, settings["data"], store, **parts["score"]) if kind.score else trained


def run_job_from_settings(spark: SparkSession, root: str, settings: dict | None = None) -> DataFrame:
    """Runs one settings map over the tables in ``root`` (default: the linear model)."""
    return run_job(spark, {"kind": "linear", "data": root} | dict(settings or {}))
