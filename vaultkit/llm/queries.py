"""Queries that apply the corpus operators to whole tables.

Each takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm import (decontamination, exact_dedup, language, licenses, minhash, packing, quality, secret_scan, sharding,
                          simhash, url_filter, whitening)
from vaultkit.llm.labelled_urls import LABELLED_URLS

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """The fifth of the documents whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality.LineModel:
    """The line model, learned from the labels of ``docs`` outside the held-out fifth."""
    return quality.train(docs, table(spark, sf_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from training."""
    docs = table(spark, sf_dir, "documents")
    scored = quality.score(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document states, with the sentences that show it."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is passages of benchmark items."""
    windows = decontamination.item_windows(table(spark, sf_dir, "benchmark"))
    return decontamination.find_passages(table(spark, sf_dir, "documents"), windows).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"))
    pieces = packing.stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge(table(spark, sf_dir, "pages"), URL_RULES, url_filter.train(LABELLED_URLS)).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page; the trigram models learn from the languages of the documents."""
    return language.identify(table(spark, sf_dir, "pages"), language.train(table(spark, sf_dir, "documents")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: those that patterns name, and others that only one owner has.

    A document's source is its owner; a source's documents in one language are a repository.
    """
    found = secret_scan.scan_secrets(table(spark, sf_dir, "documents"), repository=F.concat_ws("/", "source", "lang"))
    kinds = list(secret_scan.PATTERNS)
    count = [F.size(F.filter(F.col("spans.kind"), F.lit(k).__eq__)).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(kinds)]
    named = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return found.select("doc_id", *count, F.sha2(secret_scan.listed(named), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, tokens and rows."""
    return sharding.assign_shards(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of all documents with equal texts stays."""
    return exact_dedup.find_copies(table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to four whitened components of every complete embedding, one row for each."""
    vectors = table(spark, sf_dir, "embeddings")
    model = whitening.fit(vectors)
    shares = (model.eigenvalues / model.trace).tolist() if model else []
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that have at least 80 % of their two-word shingles in common."""
    return minhash.near_duplicates(table(spark, sf_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
