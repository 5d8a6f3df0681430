"""Published tables kept in parts, of which a new version rewrites only some.

A version is a small index naming the folder of each part.  Publishing
writes the replaced parts to a fresh folder and then the new index, so
readers see all of them at once, and the files of other parts stay as they
are.  A part made from another table's part records that one's folder, which
shows whether it is still up to date, also after a run that was stopped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.sources import snapshots

# The column that names a row's part; its values are plain text such as dates.
PART = "_part"
INDEX = "part string, path string, rows bigint, source string"


@dataclass(frozen=True)
class Part:
    path: str | None  # None if the part has no rows
    rows: int
    source: str | None = None


def current_parts(spark: SparkSession, root: str) -> dict[str, Part]:
    """The parts of the table under ``root`` by name; none if nothing is published."""
    version = snapshots.current(spark, root)
    if version is None:
        return {}
    index = spark.read.schema(INDEX).parquet(version.path)
    return {row["part"]: Part(row["path"], row["rows"], row["source"]) for row in index.collect()}


def publish_parts(df: DataFrame, root: str, sources: Mapping[str, str | None] | None = None,
                  tag: int | None = None) -> snapshots.Published:
    """Make the rows of ``df`` the current ones of their parts; all others stay.

    ``sources`` names the replaced parts with the folders they were made from
    (by default the parts found in ``df``).  One that has no rows in ``df``
    becomes empty.  The returned row count is that of the whole table.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    path = f"{root}/parts-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(PART).parquet(path)
    # One row per part.
    counts = dict(map(tuple, spark.read.schema(df.schema).parquet(path).groupBy(PART).count().collect()))
    sources = dict.fromkeys(counts) if sources is None else sources
    parts = current_parts(spark, root) | {
        name: Part(f"{path}/{PART}={name}" if name in counts else None, counts.get(name, 0), source)
        for name, source in sources.items()}
    index = spark.createDataFrame([(name, p.path, p.rows, p.source) for name, p in parts.items()], INDEX)
    return replace(snapshots.publish(index.coalesce(1), root, tag=tag), rows=sum(p.rows for p in parts.values()))


def read_parts(spark: SparkSession, root: str, schema: T.StructType, names=None) -> DataFrame:
    """The rows of the table, or of the named parts only, without the part column."""
    paths = sorted(part.path for name, part in current_parts(spark, root).items()
                   if part.path and (names is None or name in names))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
