"""The text operators over a folder of tables, with their production settings.

Each function takes (spark, tables_dir) and returns one DataFrame over the
whole table.  Intermediate tables go to a new folder under
``spark.checkpoint.dir``.  Vocabulary files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (alignment, decontamination, exact_dedup, language_id, lexical_search,
                            line_dedup, mixture, packing, quality, secret_scan, simhash, suffix_tree, warc)
from forecourt.llm.text import id_remainder
from forecourt.session import new_work_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of what stays."""
    kept = line_dedup.drop_frequent_lines(_table(spark, tables_dir, "documents"),
                                          new_work_folder(spark, "lines"), min_docs=10, min_key=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    return (exact_dedup.duplicates(spark, f"{tables_dir.rstrip('/')}/documents.parquet",
                                   new_work_folder(spark, "exact"))
            .withColumnRenamed("digest", "text_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").withColumn(
        "held_out", id_remainder("doc_id", 4) == 2)
    network = language_id.learn(documents.where(~F.col("held_out")), per_language=1500)
    return (language_id.predict(documents, network)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", *[secret_scan.count_of(F.col("spans"), kind).alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.as_text(known), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the class of near copies it is in."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"),
                                   new_work_folder(spark, "simhash"), shingle_words=4, max_bits=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labels."""
    documents = _table(spark, tables_dir, "documents").withColumn(
        "held_out", id_remainder("doc_id", 4) == 2)
    labels = _table(spark, tables_dir, "labels")
    machine = quality.learn(documents, labels.where(id_remainder("doc_id", 4) != 2), sample_rows=6000)
    return (quality.score(documents, machine)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by a mixture of 150% of all words."""
    return mixture.mixed_sizes(_table(spark, tables_dir, "documents"),
                               new_work_folder(spark, "mixture"),
                               weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list them from the capture index."""
    folder = new_work_folder(spark, "warc")
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), folder, min_revisit=100)
    index = warc.CaptureIndex.build(warc.read_archives(spark, archives), f"{folder}/index")
    return index.captures().select("page_id", "payload_bytes", "payload_digest", "record_type",
                                   "refers_to")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    return (suffix_tree.score(documents, new_work_folder(spark, "likelihood"),
                              row=suffix_tree.file_rows(), training=~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with up to a fifth of it edited."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark"),
                                      max_edits=0.2, target_recall=0.95)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most terms with each benchmark item."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"),
                                         new_work_folder(spark, "search"), top=10)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), new_work_folder(spark, "packing"),
                          vocabulary=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          size=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies cut each document, and how often their ids meet in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(_table(spark, tables_dir, "documents"), new_work_folder(spark, "alignment"),
                              byte_vocabulary=os.path.join(folder, "byte_bpe_50k.json"),
                              piece_model=os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
