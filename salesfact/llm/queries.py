"""The corpus operators as queries over a folder of tables: functions of (spark, tables_dir).

Each runs one operator over a whole table with its production parameters and returns a digest
of the result, one row per input row or query.  Vocabulary files are taken from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfact.llm import languages
from salesfact.llm.decontaminate import find_benchmark_passages
from salesfact.llm.id_files import read_ids, write_ids
from salesfact.llm.packing import pack_documents
from salesfact.llm.personal_data import find_personal_data
from salesfact.llm.sharding import assign_shards
from salesfact.llm.simhash import near_duplicates
from salesfact.llm.token_counts import count_tokens
from salesfact.llm.topk import top_k
from salesfact.llm.toxicity import held_out, score_toxicity, train
from salesfact.llm.whitening import fit_whitening, identity_error, whiten
from salesfact.llm.wrappers import extract_main_text
from salesfact.operators.lineage import materialize
from salesfact.session import work_dir
from salesfact.sources.tables import table_path


def vocabulary(name: str) -> str:
    """The path of a vocabulary file below TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 ids."""
    return pack_documents(_read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_read(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, and its shard once there are 17."""
    return assign_shards(_read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hex digits, and near-duplicate group."""
    return near_duplicates(_read(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _joined(spans: str) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: plain identifiers by kind and checksum, and all spans."""
    found = find_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.withColumn("plain", F.expr("filter(spans, s -> not s.disguised)"))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as long) as n_{kind}")
          for kind in ("email", "ip", "card", "phone")],
        F.sha2(_joined("plain"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids, written to range-coded files and read back."""
    path = work_dir(spark, "token-ids")
    write_ids(_read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return read_ids(spark, path, keep_ids=False)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark."""
    found = find_benchmark_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"),
                                    _read(spark, tables_dir, "benchmark"))
    hit = "aggregate(word_spans, 0L, (n, s) -> n + s.end - s.start)"
    return found.select(
        "doc_id", "n_words", F.expr(hit).alias("n_hit"), F.expr("cast(size(items) as long) as n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr(f"{hit} > 0 as contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of documents that are not held out."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(documents, _read(spark, tables_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return count_tokens(_read(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight main components, each scaled to variance 1: a row for each."""
    vectors = _read(spark, tables_dir, "embeddings")
    fitted = fit_whitening(vectors)
    found = materialize(whiten(vectors, fitted), "whitened")
    return found.select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.element_at(F.array(*map(F.lit, [*fitted.explained, 0.0])), F.col("place") + 1).alias("explained"),
        F.lit(identity_error(found, len(fitted.explained))).alias("identity_error"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from those that are not held out."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.train(documents)
    return languages.label_languages(documents, model).select(
        "doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")
