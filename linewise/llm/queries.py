"""The operators applied to whole tables of a dataset folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.filter_audit import audit_filters
from linewise.llm.fingerprints import fingerprint_edits
from linewise.llm.languages import identify_languages
from linewise.llm.mixing import words_taken
from linewise.llm.packing import pack_documents
from linewise.llm.personal_data import span_digest
from linewise.llm.quality import score_quality
from linewise.llm.ranked_search import search
from linewise.llm.repeats import remove_repeats
from linewise.llm.shingle_join import near_duplicates
from linewise.llm.token_counts import count_tokens
from linewise.llm.toxicity import score_toxicity
from linewise.llm.vector_links import linked_vectors


def fold(folds: int) -> Column:
    """A fixed random fold of each document, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; fold 2 of 4 is held out of training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(4) != 2)
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                           labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of each piece of the packed documents."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    return span_digest(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and near-duplicate component."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; fold 2 of 4 is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(documents, documents.where(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "unfamiliar")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; fold 0 of 5 is held out of training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0)
    scores = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                            labels.select("doc_id", F.col("toxic").alias("label")))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they are."""
    found = fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of each embedding."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages are removed."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per source, in every order of applying them."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the byte-level tokenizer, and which exceed 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
