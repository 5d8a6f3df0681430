"""Clean a text collection for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it
keeps, in the columns of ``documents``; the last returns the mixture, in
which a document stands as often as it is taken.  ``run`` applies all
stages, writing each result as Parquet for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import decontamination, language_id, line_dedup, mixture, simhash
from forecourt.llm.text import stored, whole_text
from forecourt.session import new_work_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: blank, without letters, or unclear.

    A score below one half means that no language holds most of the text.  It
    says nothing about a text shorter than one window, such as a single word,
    so those stay.  Without any labelled text to learn from, all texts that
    contain letters stay.
    """
    network = language_id.learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, network, names=("__lang", "__score"))
    clear = (F.col("__score") >= 0.5) | (F.octet_length("text") < language_id.WINDOW)
    return found.where((F.col("__lang") != language_id.UNDETERMINED) & clear).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines found in ten or more documents; drop documents left without text."""
    kept = line_dedup.drop_frequent_lines(docs, new_work_folder(spark, "lines"), min_docs=10, min_key=1)
    blank = F.col("text").rlike(r"^[\x20\x09-\x0D]*$")
    return kept.where(~blank).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near copies, one with the smallest id.

    Ids may repeat or be null, so rows are told apart by a number of their
    own, which is stored with them to stay the same.
    """
    folder = new_work_folder(spark, "simhash")
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), folder, "rows")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("__row").alias("row"))
    classes = simhash.near_duplicates(rows.select(key.alias("key"), "text"), folder, shingle_words=4,
                                      max_bits=4, doc_id="key")
    dropped = stored(classes.where(F.col("doc_id.row") != F.col("component_id.row"))
                     .select(F.col("doc_id.row").alias("__dropped")), folder, "dropped")
    return (rows.join(dropped.hint("merge"), F.col("__row") == F.col("__dropped"), "left_anti")
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, slightly edited or not.

    Documents are known by a digest of their text, as ids may repeat or be null.
    """
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    digest = F.sha2(whole_text("text"), 256)
    leaks = stored(decontamination.find_items(docs.select(digest.alias("digest"), "text"), benchmark,
                                              max_edits=0.2, target_recall=0.95, doc_id="digest")
                   .select(F.col("doc_id").alias("__leaked")).distinct(),
                   new_work_folder(spark, "leaks"), "leaks")
    return docs.join(leaks.hint("merge"), digest == F.col("__leaked"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source has its share."""
    return mixture.mix(docs, new_work_folder(spark, "mixture"), weights=(3, 1, 2), share=1.5,
                       max_epochs=2.0)


STAGES = [
    ("language ID", keep_identified_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
