"""The corpus operators bound to a folder of tables: ``fn(spark, tables_dir) -> DataFrame``.

Each runs over every row and the whole text of its table. Classifiers learn
from one part of the documents, by the crc32 of their ids; the other part is
marked ``held_out``, so accuracy can be measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import alignment, decontaminate, language, licences, mixing, quality, search, sharding, similar, tokens, toxicity
from snapmart.llm.labels import fold
from snapmart.sinks.work import new_work_dir
from snapmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as token files and read back: each one's place, length and checksum in the id stream."""
    path = new_work_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return tokens.token_digests(tokens.read_tokens(spark, path))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document being toxic."""
    documents, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document being of good quality."""
    documents, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return _judged(quality.score_quality(documents, model), held_out)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of each."""
    return decontaminate.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    documents, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    found = language.identify_languages(documents, language.fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that small languages get a greater share of the tokens."""
    documents = read_table(spark, tables_dir, "documents")
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.mixing_rates(documents, labelled, mixing.domains_of(labelled))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, and its place there, with nearly equal bytes in all shards."""
    work = new_work_dir(spark, "shards")
    sharding.describe_records(read_table(spark, tables_dir, "documents")).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    placed = sharding.assign_shards(records, sharding.update_map(records, f"{work}/map", shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    work = new_work_dir(spark, "alignment")
    alignment.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model")).write.parquet(work)
    aligned = spark.read.parquet(work)
    return alignment.rate_links(aligned, alignment.link_counts(aligned))


def documents_of_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), new_work_dir(spark, "search"))
