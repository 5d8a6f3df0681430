"""Key resolution and ranking.

``latest_per_key`` is the upsert primitive: a log of writes resolves to one
row per key, the newest write winning.  It is a ``row_number() = 1``
window, which Spark plans with a partial group limit before the shuffle,
so a hot key sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs group together): the first by ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def latest_per_key(df: DataFrame, keys: Sequence, write_order: Sequence) -> DataFrame:
    """Resolve a write log: per key, the row with the greatest write order."""
    return first_per_key(df, keys, [c.desc() for c in _cols(write_order)])


def top_per_group(df: DataFrame, keys: Sequence, order: Sequence[Column], n: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))
