"""From raw documents to a training mixture, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of the tables.  It
returns the documents that it keeps, with the same columns; the last adds how often to read each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slidekit.llm.decontaminate import remove_contamination
from slidekit.llm.exact_dedup import drop_exact_duplicates
from slidekit.llm.language_id import fit_language_model, identify_language
from slidekit.llm.mix import mix_sources
from slidekit.llm.ngram_join import drop_near_duplicates
from slidekit.llm.queries import length_class
from slidekit.llm.storage import stored
from slidekit.session import ship_package
from slidekit.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter and those that resemble no language of the labelled ones."""
    ship_package(spark)
    plain = [f"c{i}" for i in range(len(docs.columns))]  # leaves columns named like the model's own alone
    found = identify_language(docs.toDF(*plain), fit_language_model(docs), plain[docs.columns.index("text")])
    return found.filter("not rejected").select(plain).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group linked by 80 % common five-word shingles."""
    ship_package(spark)
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    ship_package(spark)
    return remove_contamination(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mixes length classes, languages and sources with less weight on the large ones."""
    return mix_sources(docs, [length_class(), "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", remove_benchmark),
    ("mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table, each result stored before the next begins."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
