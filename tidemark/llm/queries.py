"""One function of (spark, base_dir) for each operator, over the whole of its table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_overlap import with_overlap
from tidemark.llm.collocations import collocations
from tidemark.llm.common import checkpoint_folder, read_table, with_unique_ids
from tidemark.llm.neural_lm import language_scores
from tidemark.llm.page_wrappers import with_main_text
from tidemark.llm.quality_filter import scored_documents
from tidemark.llm.sentence_dedup import with_sentences_removed
from tidemark.llm.similarity_join import similar_documents
from tidemark.llm.source_mixture import sampled_mixture
from tidemark.llm.suffix_dedup import with_repeats_removed
from tidemark.llm.vector_dedup import near_vectors
from tidemark.llm.warc_archive import read_captures, write_archives, write_index


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that verbatim benchmark windows cover, and which items they are from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_overlap(docs, read_table(spark, base_dir, "benchmark")).select("doc_id", "overlap.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_words", "longest_start")


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur in another place too."""
    docs = with_repeats_removed(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by shared five-word shingles."""
    docs, own = with_unique_ids(read_table(spark, base_dir, "documents").select("doc_id", "text"), "doc_id")
    groups = similar_documents(docs)
    if own:
        return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
    named = groups.join(docs.select("id", "doc_id"), "id")
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's scores by the co-trained classifiers and whether it should be kept."""
    docs = read_table(spark, base_dir, "documents")
    return scored_documents(docs, read_table(spark, base_dir, "labels")).select("doc_id", "quality.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the documents whose tokens follow the target shares of sources, languages and topics."""
    return sampled_mixture(read_table(spark, base_dir, "documents")).select("doc_id", "source", "lang", "mixture.*")


def repeated_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the sentences of runs that occurred before."""
    docs = with_sentences_removed(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "sentences.n_sentences", "sentences.n_removed", F.col("sentences.kept").alias("text"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared checkpoint folder and read them back through the index."""
    folder = f"{checkpoint_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, base_dir, "pages"), folder)
    write_index(spark, folder)
    return read_captures(spark, folder)


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of the same label; one vector of each group is kept."""
    found = near_vectors(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(read_table(spark, base_dir, "pages"), into="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, base_dir, "documents"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document by a neural model and by word frequency, both learned from four fifths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return language_scores(read_table(spark, base_dir, "documents"), held_out=fold == 1)
