"""From raw documents to a training corpus: five stages, each stored as Parquet before the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_overlap import without_overlap
from tidemark.llm.common import checkpoint_folder, read_table
from tidemark.llm.quality_filter import scored_documents
from tidemark.llm.similarity_join import one_of_each_group
from tidemark.llm.source_mixture import sampled_mixture
from tidemark.llm.suffix_dedup import with_repeats_removed


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifiers take for good ones."""
    scored = scored_documents(docs, read_table(spark, sf_dir, "labels"), into="__quality")
    return scored.where("__quality.keep").drop("__quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return one_of_each_group(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their strings of 200 bytes that occur elsewhere, and ``n_chars`` to match."""
    found = with_repeats_removed(docs, into="__repeats", as_text=True)
    changed = F.col("__repeats.n_removed") > 0
    return found.withColumns({
        "text": F.when(changed, F.col("__repeats.kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("__repeats.kept")).otherwise(F.col("n_chars")),
    }).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any verbatim window of a benchmark item."""
    return without_overlap(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens follow the target shares of sources, languages and topics."""
    return sampled_mixture(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("similar documents", keep_one_of_similar),
    ("repeated strings", remove_repeated_strings),
    ("benchmark copies", drop_benchmark_copies),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; their results are stored in the shared checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
