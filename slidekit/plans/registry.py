"""Jobs over the slide registry and the crawled file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slidekit.plans.common import tables
