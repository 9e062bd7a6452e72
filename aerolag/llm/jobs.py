"""The corpus jobs over stored tables: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm import decontamination, line_quality, mixing, near_duplicates, packing, page_text, pseudonyms
from aerolag.llm import text_rules, vector_search, warc, whitening
from aerolag.sources.tables import read_table

#: Setting that holds the secret key of the pseudonyms; without it a public default is used.
KEY_SETTING = "spark.aerolag.pseudonymKey"
DEFAULT_KEY = "aerolag"
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, DEFAULT_KEY)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count="n_replaced")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    field = line_quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.score_documents(docs, field)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and listed as read back from them."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact and near copies of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in the training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of sources takes of every document."""
    return mixing.mixture_report(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return text_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its 16 strongest components, each scaled to a variance of one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    return decontamination.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                                  read_table(spark, tables_dir, "benchmark"))
