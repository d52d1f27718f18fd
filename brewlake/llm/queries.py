"""The operators applied to the tables of one folder, with production settings.

Every function takes the session and a folder holding ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and returns one DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import (
    credentials, decontaminate, language, mixing, near_dedup, neighbours, page_text, pii, toxicity, url_filter,
)
from brewlake.llm.tables import held_out
from brewlake.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the rows not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()).where(F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    return decontaminate.leaks(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark")).drop("text_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    return pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mixing.taken_words(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled rows not held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model,
                                   threshold=0.3).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = page_text.main_text(pages, page_text.train()).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the credentials in every document."""
    return credentials.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, searched among all."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every web page may be crawled, and the rule that says so."""
    rules = [url_filter.Rule(verdict, pattern) for verdict, pattern in (
        ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))]
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
