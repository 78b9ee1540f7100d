"""Importance resampling: draw the documents that look most like a target collection.

Both collections are described by how often their words and word pairs fall into each
of ``BUCKETS`` hash buckets. A bucket's gain is the logarithm of how much more often the
target uses it, a document's weight the mean gain of its features. Adding Gumbel noise
to the weights and taking the highest scores draws without replacement, in proportion
to the exponential of the weights.

Only bucket counts leave the tasks: their number is fixed, however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.hashed_grams import word_grams
from starload.llm.words import PUNCTUATION
from starload.operators.keys import assign_keys
from starload.sources.snapshot import materialize

BUCKETS = 10_000
LONGEST = 2  # words of the longest feature
SCALE = 1_000  # gains and scores are whole thousandths
MIN_WORDS, PERCENT, SEED = 20, 25, 7

WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for grams in word_grams(batch["text"], PUNCTUATION, LONGEST):
                np.add.at(total, grams.checksums() % BUCKETS, grams.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    counted = texts.select("text").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed frequencies, target to corpus, in thousandths."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (floored mean gain, 0 without features)."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams in word_grams(batch["text"], PUNCTUATION, LONGEST):
                n = np.bincount(grams.row, minlength=grams.last - grams.first)
                of_slot = gain[grams.checksums() % BUCKETS]
                total = np.zeros(len(n), np.int64)
                np.add.at(total, grams.row, of_slot[grams.slot])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(grams.first, len(n)).cast(pa.int64()), pa.array(grams.words.astype(np.int64)), pa.array(n.astype(np.int64)),
                     pa.array(total // np.maximum(n, 1))], names=[f.split()[0] for f in WEIGHTS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(weights, WEIGHTS)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) and draw ``percent`` of those with enough words.

    Returns doc_id, n_features, weight, score and rank: 1, 2, ... by falling score, ties by
    rising doc_id, null for rows not drawn. ``target`` needs a column text. The noise
    depends on ``seed`` and doc_id alone. Words are runs of ASCII letters, digits and any
    other non-ASCII characters, with A-Z lower-cased. Null and empty texts have no features
    and weigh 0; a null doc_id draws noise like an empty one and comes first among ties.
    Repeated rows are drawn one by one. An empty ``docs`` gives an empty result, an empty
    ``target`` equal counts for all buckets; other columns are ignored.
    """
    weighed = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    numbered = assign_keys(able, [F.desc("score"), F.col("doc_id").asc_nulls_first()], "rank")
    columns = "doc_id", "n_features", "weight", "score"
    return numbered.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))
