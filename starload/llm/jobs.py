"""The training-data operators applied, with production settings, to whole tables.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (decontamination, mixing, near_duplicates, packing, page_text, personal_data, repeats, resampling, token_files,
                          toxicity, vector_search)
from starload.session import new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-ID files and list what the files hold."""
    path = new_work_dir(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_file)
    return token_files.read_token_files(spark, path)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors, by whole-number inner product, of every 50th embedding."""
    vectors = _table(spark, sf_dir, "embeddings").where(vector_search.is_usable(F.col("embedding"))) \
        .select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", "vec_id", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the passage's place."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a mix of the sources at damped weights."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents").select("doc_id", "source"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out fold."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, sf_dir, "labels")))
    return scored.select("doc_id", toxicity.in_held_out_fold(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's component of near duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicates.find_near_duplicates(_table(spark, sf_dir, "documents"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in personal_data.PATTERNS],
                        F.sha2(personal_data.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_list(F.concat("base", "added")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when passages that earlier documents hold are removed."""
    return repeats.remove_repeats(_table(spark, sf_dir, "documents"))


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, sf_dir, "pages"))


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a quarter drawn by it."""
    return resampling.resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    packed = packing.pack(_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", F.col("offset").cast("long").alias("offset"))
