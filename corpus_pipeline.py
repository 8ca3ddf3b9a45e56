"""From raw documents to token ids, in five stages.

Each stage takes (spark, documents, source folder) and returns a table, which is written before the
next stage reads it. All but the last return documents with the columns that they got.

Every row is a document of its own, also if its doc_id is null or occurs again, and only the rows that
a stage rejects are lost. Columns beside doc_id, text, lang and n_chars may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import byte_bpe, decontamination, languages, line_runs, minmax_dedup
from hourwise.llm.storage import small_side, stored


def _key(docs: DataFrame) -> Column:
    """Names a document for verdicts that its text alone decides."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` but for those whose key is in ``rejected``."""
    rejected = small_side(stored(rejected.select("key").distinct(), name))
    return docs.join(rejected, _key(docs) == rejected["key"], "left_anti")


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, doc): a stored copy that gives every document a number of its own."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), name)


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents without letters, and those that no language fits better than the others."""
    learnt = languages.train(docs, F.lit(True))
    found = languages.identify(docs.select(_key(docs).alias("key"), "text"), learnt, "key")
    return _without(docs, found.where("not accepted"), "known_language")


def new_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut runs of lines that stand earlier; drop documents of which nothing else is left."""
    rows = _numbered(docs, "new_lines")
    runs = line_runs.repeated_runs(rows.select("row", F.col("doc.text").alias("text")), "row")
    kept = F.array_join(line_runs.kept_lines(F.split("doc.text", "\n", -1), F.col("runs")), "\n")
    changed = {"text": kept, "n_chars": F.length(kept).cast(docs.schema["n_chars"].dataType)}
    columns = [F.when(F.col("runs").isNull(), F.col("doc")[c]).otherwise(changed.get(c, F.col("doc")[c])).alias(c) for c in docs.columns]
    left = F.col("runs").isNull() | (F.trim(kept) != "")
    return rows.join(runs, "row", "left").where(left).select(*columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(docs, "one_of_each")
    found = minmax_dedup.near_duplicates(rows.select("row", F.col("doc.text").alias("text")), "row")
    copies = small_side(stored(found.where("not kept").select("row"), "one_of_each"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def no_benchmarks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    found = decontamination.contaminated(docs.select(_key(docs).alias("key"), "text"), benchmark, "key")
    return _without(docs, found, "no_benchmarks")


def token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of every document that is left, as the binary of 32-bit integers."""
    return byte_bpe.encode(docs, release=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"pipeline_{name}")
    return docs
