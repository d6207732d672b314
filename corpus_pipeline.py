"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the dataset folder, and returns the documents it keeps, with the
same columns; the last returns the pieces of the packed sequences. Stages decide about each
row by itself, so ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.mixing import words_taken_by_row
from linewise.llm.packing import pack_documents
from linewise.llm.personal_data import mask_personal_data
from linewise.llm.quality import score_quality
from linewise.llm.queries import word_tokenizer
from linewise.llm.shingle_join import near_duplicates
from linewise.llm.store import numbered, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = numbered(docs)
    rejected = score_quality(rows, labels).where("predicted = 0").select("row")
    return rows.join(rejected, "row", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows.

    A document without an id is kept only if its whole group has none.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document appears as often as the mix takes its words, to the nearest whole number.
    Documents without words stay once.
    """
    rows = numbered(docs)
    copies = words_taken_by_row(rows).select("row", F.when(F.col("size") == 0, 1).otherwise(
        F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("copies")).where("copies > 0")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("keep good texts", keep_good_texts),
    ("drop near duplicates", drop_near_duplicates),
    ("mask personal data", mask_private_spans),
    ("mix sources to weights", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
