"""Column helpers shared by the text operators.

White space always means the six ASCII characters space, tab, line feed,
vertical tab, form feed and carriage return, and lower-casing touches A-Z
only, so that results do not depend on a platform's Unicode tables.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes Spark's faster ``lower``."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def strip_spaces(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The runs of non-space characters, in order; none for a blank text."""
    stripped = strip_spaces(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, SPACE_RUN))


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable fold number."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % modulus


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage in storage that outlives executors, and gives the
    planner the table's true size for its join choices.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
