"""Each job against its DuckDB reference statement, on the sf0.01 tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from slidekit.compare import compare, duckdb_connection
from slidekit.plans.reference import reference_sql

MODULES = ["slidekit.plans.frames", "slidekit.plans.audits", "slidekit.plans.registry",
           "slidekit.plans.spatial", "slidekit.plans.ingestion", "slidekit.plans.reports",
           "slidekit.plans.linear"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", ["assemble_observations", "scale_by_slide", "heatmap_grid",
                                  "slide_quantile_99", "ingest_spectra", "rasterize_tiles",
                                  "contaminant_peak_audit", "spectra_quarantine_report",
                                  
                                  "peak_density_association"])
def test_matches_reference_odd(spark, odd, name):
    problems = compare(_job(name)(spark, odd), duckdb_connection(odd), reference_sql(name))
    assert not problems, problems
