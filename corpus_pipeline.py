"""From raw documents to training tokens in five stages.

``STAGES`` lists (name, function) in order. A function takes (spark, docs, sf_dir),
where ``docs`` are the rows that the stage before it kept, and returns a DataFrame.
``run`` writes each result as Parquet and hands the reread table to the next stage.
All stages but the last return the columns of ``documents``; every stage keeps rows
with null texts, and none is drawn by sample or cap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from starload.session import new_work_dir
from starload.sources.snapshot import materialize, write_snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest ID, of each component of near duplicates."""
    copies = near_duplicates.find_near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or edited."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = materialize(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in the order of a mix that follows the sources' weights."""
    order = ["mix_slot", "mix_place"]
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-ID files of all documents in stored order, and the index of what they hold."""
    path = new_work_dir(spark, "corpus-tokens")
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    token_files.write_token_files(stored, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), ["file", "row"])
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", order_by_mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the index of the written token files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
