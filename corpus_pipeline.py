"""Clean a text corpus and pack it into training sequences, stage by stage.

Every stage is a function of (spark, docs, tables_dir) that works on all documents the stage
before kept.  ``run`` writes each stage's result to the shared checkpoint folder and starts the
next one from there, so a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfact.llm.decontaminate import find_benchmark_passages
from salesfact.llm.packing import pack_documents
from salesfact.llm.personal_data import find_personal_data
from salesfact.llm.queries import vocabulary
from salesfact.llm.simhash import near_duplicates
from salesfact.llm.toxicity import score_toxicity, train
from salesfact.operators.lineage import materialize
from salesfact.operators.setops import ROW_NUMBER, numbered, rows_with_numbers
from salesfact.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that a classifier learned from the labels table does not find toxic."""
    model = train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the first of those with its smallest id.

    Ids may be repeated or null, so rows are told apart by a number of their own.  The texts stay
    where they are: only the numbers of the rows to keep are sent around.
    """
    rows = materialize(numbered(docs), "documents")
    groups = near_duplicates(rows.select("text", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
        F.col(ROW_NUMBER).alias("row")).alias("doc_id")))
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(ROW_NUMBER))
    return rows_with_numbers(rows, first)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark table."""
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.where("size(word_spans) = 0").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the text."""
    masked = find_personal_data(docs, masked=True)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' ids into sequences of 2048: one row per piece, with its ids."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
