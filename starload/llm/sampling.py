"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, or all if there are fewer, chosen by a hash of
    doc_id. Only a filter: no text is sorted, shuffled or sent anywhere to choose."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
