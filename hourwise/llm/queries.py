"""The operators of this package applied to the tables of a source folder.

Each function takes (spark, source folder) and returns one row per document, vector or packed row, in
which long texts and id lists appear as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import (
    bloom_model,
    byte_bpe,
    decontamination,
    filter_audit,
    languages,
    line_runs,
    merkle,
    minmax_dedup,
    packing,
    personal_data,
    resharding,
    suffix_trees,
    vector_forest,
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from 0 on: a checksum of its id, so that it never changes."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def find_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all places as kind:start:end."""
    found = personal_data.personal_data(_table(spark, source, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    tokens = byte_bpe.encode(_table(spark, source, "documents"), with_text=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Training rows of equal length that hold the tokens of all documents."""
    return packing.pack(_table(spark, source, "documents"))


def remove_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_runs.without_repeated_runs(_table(spark, source, "documents"))


def find_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """The documents that hold items of the benchmark, with the words covered."""
    return decontamination.contaminated(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs, held_out = _table(spark, source, "documents"), fold("doc_id", 4) == 2
    found = languages.identify(docs, languages.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return minmax_dedup.near_duplicates(_table(spark, source, "documents"), percent=85)


def find_near_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_forest.near_vectors(_table(spark, source, "embeddings"))


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document holds."""
    kept = suffix_trees.without_repeated_passages(_table(spark, source, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """The probability of every document under a model learnt from nine of ten folds."""
    held_out = fold("doc_id", 10) == 0
    scores = bloom_model.score_texts(_table(spark, source, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def prove_documents(spark: SparkSession, source: str) -> DataFrame:
    """A proof for every document against a manifest by source, and whether it shows a changed text.

    In one of five documents, picked by a checksum of the id, the capitals A-Z are lower-cased after the
    manifest was built. Only those whose text this changes must fail.
    """
    docs, capitals = _table(spark, source, "documents"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    leaf = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(fold("doc_id", 5) == 0, leaf(F.translate("text", capitals, capitals.lower())))
    leaves = docs.select("doc_id", merkle.group_name(F.col("source")).alias("name"), leaf(F.col("text")).alias("digest"), changed.alias("changed"))
    manifest = merkle.build(leaves, ["doc_id"])
    found = merkle.prove(manifest, manifest.leaves.select("doc_id", "name", "rank", "changed"))
    root = merkle.folded(F.coalesce("changed", "leaf"), F.col("path"))
    found = found.select("doc_id", "leaf", F.col("top").alias("subroot"), "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_filters(spark: SparkSession, source: str) -> DataFrame:
    """What five filters remove from each source, step by step in all their orders."""
    return filter_audit.interactions(filter_audit.masks(_table(spark, source, "documents"), _table(spark, source, "labels")))


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents moved from the files they lie in to 40 shards of nearly equal bytes."""
    found = resharding.reshard(_table(spark, source, "documents"), F.col("_metadata.file_path"), 40)
    none = F.lit(None).cast("int")
    return found.select("doc_id", "size", F.col("checksum").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", none.alias("grown_shard"), "was")
