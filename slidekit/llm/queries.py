"""Jobs over the text tables of a folder: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.llm.chat_format import format_conversations, masked_texts, read_back
from slidekit.llm.class_lm import fit_class_model, score_texts
from slidekit.llm.decontaminate import contamination
from slidekit.llm.exact_dedup import exact_groups
from slidekit.llm.language_id import fit_language_model, identify_language, remainder
from slidekit.llm.licenses import scan_licenses
from slidekit.llm.mix import mix_sources
from slidekit.llm.ngram_join import near_duplicate_groups
from slidekit.llm.personal_data import KINDS, find_personal_data
from slidekit.llm.url_filter import Rule, judge_urls
from slidekit.llm.warc import archive_pages
from slidekit.llm.whitening import fit_whitening, identity_error, whiten
from slidekit.session import ship_package
from slidekit.sources.tables import table_path

URL_RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links of 90 % common word trigrams."""
    return near_duplicate_groups(_table(spark, root, "documents"), size=3, percent=90)


def chat_digests(tree: DataFrame) -> DataFrame:
    """Formats the best path of every reply tree and digests what can be read back from it."""
    done = format_conversations(tree)
    turns = read_back(F.col("formatted"))
    learned = F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "")
    return done.select("conversation", "formatted", turns.alias("turns"), learned.alias("learned")) \
        .select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, with their coverage and place."""
    found = scan_licenses(_table(spark, root, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def text_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Scores all documents with a class model that a fifth of them, held out, did not train."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 1
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page by the longest rule that fits its URL."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def length_class():
    """Domain by the length of a text: notes, articles and books."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("book")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is read when sources are mixed by length class, language and source."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs, [length_class(), "lang", "source"])
    return mixed.select("doc_id", "lang", "source", "copies")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of the benchmark."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: plain finds by kind, and all spans, disguised ones included."""
    found = find_personal_data(_table(spark, root, "documents"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_groups(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that a quarter of them, held out, did not train."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight directions of largest variance, scaled to unit variance."""
    rows = _table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows)
    found = whiten(rows, model)
    error = identity_error(found, len(model.scales))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return found.select(
        "vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
             "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and reports every record as it is read back."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return archive_pages(spark, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
