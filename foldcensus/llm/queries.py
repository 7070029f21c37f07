"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    length,
    sha1,
    size,
    sort_array,
)

from foldcensus.llm.embedding_dedup import find_near_duplicate_vectors
from foldcensus.llm.license_rules import MENTION
from foldcensus.llm.licenses import scan_licenses
from foldcensus.llm.mixing import cyclic_weights, plan_mix
from foldcensus.llm.pii import pseudonymize
from foldcensus.llm.quality import score_quality
from foldcensus.llm.simhash import find_near_duplicate_groups
from foldcensus.llm.steps import stored
from foldcensus.llm.toxicity import fit_toxicity, with_toxicity
from foldcensus.llm.web_archive_reader import read_index, read_records, resolve_revisits
from foldcensus.llm.web_archive_writer import write_packages
from foldcensus.runtime import new_temp_folder

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT_ID = 1
SECRET_CONFIG_KEY = "spark.foldcensus.pseudonyms.secret"

_DEMO_SECRET = "public secret for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR`` directory."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').absolute()}"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category probabilities and its ``toxic`` and ``kept`` flags."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id",
        col("rejected").alias("toxic"),
        (~col("rejected")).alias("kept"),
        *(f"p_{category}" for category in reversed(model.categories)),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS)).drop("row_key")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and where it mentions the three most common ones by name.

    These *base* mentions are reported even when a more specific detection overrides them.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_mentions = F.filter(
        "detections", lambda detection: detection["evidence"] == MENTION.name
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("long").alias("n_base"),
        array_min(base_mentions["start"]).cast("long").alias("first_word"),
        array_max(base_mentions["start"]).cast("long").alias("last_word"),
        format_labels(base_mentions["label"]).alias("base_labels"),
        format_labels(concat(base_mentions["label"], "labels")).alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the count and kinds of PII replaced."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"anyone can undo these pseudonyms; set {SECRET_CONFIG_KEY}", stacklevel=2
        )
    return pseudonymize(read_corpus_table(spark, data_dir, "documents"), secret).select(
        "doc_id",
        "text",
        size("findings").cast("long").alias("n_pii"),
        array_join(sort_array(array_distinct("findings.kind")), ",").alias("kinds"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pages to web archives under ``out``, read them back and summarize each record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(pages, out or new_temp_folder(spark, "web-archives"))
    records = read_records(read_index(packages)).select(
        *("page_id", "record_id", "record_type", "refers_to_record"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    resolved_df = resolve_revisits(
        stored(records), inherited=("payload_bytes", "payload_digest")
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to near duplicates with the same label, and its group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, quality probability and ``kept`` flag."""
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )


QUERIES = (
    toxicity_scores,
    source_mix,
    license_report,
    simhash_groups,
    pseudonymized_documents,
    archived_pages,
    embedding_groups,
    quality_report,
)
