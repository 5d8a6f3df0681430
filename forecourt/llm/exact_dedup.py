"""Exact duplicates by a stateful stream over a table's files.

The files are read as a stream, and a keyed state on disk (RocksDB,
checkpointed to the shared folder, never expired) holds one entry per
digest: how many rows have it, the largest document id among them, and
where that row's content lies (file and row number).  New files added
later continue from the same state.

A digest is only a hint.  For every digest met more than once, each row's
full text is compared with the text at the stored place, and rows that
differ form groups of their own by their full text.

Everything runs as DataFrame operations.  Rows are counted per digest
before they are shuffled, so a text that makes up a third of the table is
one row a task.

Defined results: null text counts as empty, and empty texts are equal; of
rows that repeat an id, the one read from the last place stays; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import stored, whole_text

# State on disk; no space reserved ahead, as there is one store per partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ("file", "row")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _keyed(documents: DataFrame, digest: Callable[[Column], Column], doc_id: str,
           text: str) -> DataFrame:
    return documents.select(
        F.col(doc_id).alias("doc_id"), digest(whole_text(text)).alias("digest"),
        whole_text(text).alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"))


def update_state(spark: SparkSession, path: str, checkpoint: str, *,
                 digest: Callable[[Column], Column] = sha256, doc_id: str = "doc_id",
                 text: str = "text", bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Take all files of ``path`` not yet in the state; return the state as a table.

    Rows are (digest, n, keep_id, file, row).  Files count however old they are.
    """
    # As a pattern, the path may name one file as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    files = (spark.readStream.schema(spark.read.parquet(path).schema)
             .option("maxFileAge", "36500d")
             .option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern))
    seen = (_keyed(files, digest, doc_id, text).groupBy("digest")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", *PLACE)).alias("last")))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (seen.writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        n, last = (F.col(f"value.{name}") for name in state.schema["value"].dataType.names)
        return state.select("key.digest", n.alias("n"), last.doc_id.alias("keep_id"),
                            *[last[c].alias(c) for c in PLACE])
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def duplicates(spark: SparkSession, path: str, folder: str, *,
               digest: Callable[[Column], Column] = sha256, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest."""
    state = stored(update_state(spark, path, f"{folder}/state", digest=digest, doc_id=doc_id,
                                text=text), folder, "seen")
    rows = _keyed(spark.read.parquet(path), digest, doc_id, text)

    # Full texts of the rows whose digest was met more than once.
    hits = state.where(F.col("n") > 1).select(
        F.col("digest").alias("hit"), *[F.col(c).alias(f"first_{c}") for c in PLACE])
    at_place = (F.col("file") == F.col("first_file")) & (F.col("row") == F.col("first_row"))
    members = stored(rows.join(hits, F.col("digest") == F.col("hit"))
                     .select("doc_id", "digest", "text", *PLACE, at_place.alias("at_place")),
                     folder, "members")
    originals = members.where("at_place").select(F.col("digest").alias("hit"),
                                                 F.col("text").alias("original"))
    differing = stored(members.join(originals, F.col("digest") == F.col("hit"))
                       .where(F.col("text") != F.col("original"))
                       .select("doc_id", "digest", "text", *PLACE), folder, "differing")

    # Rows that only share a digest: grouped by their whole text instead.
    own = (differing.groupBy(F.col("digest").alias("o_digest"), F.col("text").alias("o_text"))
           .agg(F.count(F.lit(1)).alias("o_n"), F.max(F.struct("doc_id", *PLACE)).alias("o_last")))
    regrouped = stored(
        differing.join(own, (F.col("digest") == F.col("o_digest")) & (F.col("text") == F.col("o_text")))
        .select(*[F.col(c).alias(f"r_{c}") for c in PLACE], "o_n", "o_last"), folder, "regrouped")
    foreign = stored(differing.groupBy(F.col("digest").alias("f_digest"))
                     .agg(F.count(F.lit(1)).alias("foreign")), folder, "foreign")
    known = (state.join(foreign, F.col("digest") == F.col("f_digest"), "left")
             .select(F.col("digest").alias("s_digest"),
                     (F.col("n") - F.coalesce("foreign", F.lit(0))).alias("n"),
                     F.struct(F.col("keep_id").alias("doc_id"), *PLACE).alias("last")))
    last = F.coalesce("o_last", "last")
    return (rows.drop("text").join(known, F.col("digest") == F.col("s_digest"))
            .join(regrouped, (F.col("file") == F.col("r_file")) & (F.col("row") == F.col("r_row")), "left")
            .select("doc_id", last.doc_id.alias("keep_id"),
                    F.coalesce("o_n", "n").alias("group_size"),
                    ((last.file == F.col("file")) & (last.row == F.col("row"))).alias("kept"),
                    "digest"))
