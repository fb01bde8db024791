"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame that is written as Parquet and read again as the next
one's ``docs``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import decontaminate, mixing, quality, similar, tokens
from snapmart.llm.queries import tokenizer_file
from snapmart.sinks.work import new_work_dir
from snapmart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that small languages get a greater share of the tokens."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.resample(docs, mixing.mixing_rates(docs, labelled, mixing.domains_of(labelled)))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and return what they hold."""
    path = new_work_dir(spark, "tokens")
    tokens.write_tokens(docs, path, tokenizer_file())
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result kept as a table under the shared work folder."""
    docs, work = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
