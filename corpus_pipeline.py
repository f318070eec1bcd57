"""From raw documents to packed training sequences, one operator after the other.

Run it with ``run(spark, folder)``; ``folder`` holds ``documents``, ``labels`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultkit.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from vaultkit.llm.common import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.drop_bad(docs, queries.quality_model(spark, docs, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, decontamination.item_windows(queries.table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_version),
    ("benchmark decontamination", keep_clean),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again by the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
