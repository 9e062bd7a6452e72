"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote:
documents that fail the quality rules go, one document of each group of copies
stays, personal values become pseudonyms, sources are mixed to their weights,
and the rest is packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm import mixing, near_duplicates, packing, pseudonyms, text_rules
from aerolag.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS, pseudonym_key
from aerolag.llm.stored import stored
from aerolag.sources.tables import read_table


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return text_rules.kept_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_duplicates.without_near_duplicates(docs)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal values replaced and lengths counted anew."""
    changed = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for: never, once or twice."""
    return mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near duplicates", drop_copies),
    ("personal values", hide_personal_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
