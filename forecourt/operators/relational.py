"""Row filters and enrichment joins shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, not_null: Sequence[str] = (),
                 not_blank: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``not_null`` columns are set and ``not_blank`` ones non-empty.

    Blank means exactly ``''``: no trimming, so these filters reach the
    Parquet scan as pushed predicates.
    """
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_blank:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def require_parsed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose parsed ``columns`` came out NULL."""
    return df.dropna(subset=list(columns))


def enrich(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
           how: str = "inner") -> DataFrame:
    """Attach ``columns`` of a keyed dimension to each fact row.

    No join hint: Spark broadcasts the dimension while its estimated size is
    under the broadcast threshold (or when adaptive execution measures it so
    at run time) and uses a sort-merge join with skew splitting otherwise.
    """
    return facts.join(dim.select(key, *columns), key, how)
