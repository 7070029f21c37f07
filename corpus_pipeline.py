"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables. All
stages except the last preserve the input columns. Each result is materialized to shared storage, so
losing an executor never recomputes an earlier stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from foldcensus.llm.line_dedup import drop_repeated_lines
from foldcensus.llm.mixing import apply_mix, cyclic_weights, plan_mix
from foldcensus.llm.packing import pack_documents
from foldcensus.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    default_tokenizer_file,
    read_corpus_table,
)
from foldcensus.llm.simhash import drop_near_duplicates
from foldcensus.llm.steps import materialize_result
from foldcensus.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier chain on the labelled documents in ``sf_dir`` and filter out toxic rows.

    Rows are classified independently, and null text is treated as empty. All rows are kept unless
    the labels include both classes.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that contain only duplicate lines are dropped. Rows with null or blank text, and
    duplicate rows, are kept.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts with no words form a group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep the original id.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, and return the chunks with token ids."""
    packed_df = pack_documents(docs, default_tokenizer_file(), END_OF_DOCUMENT_ID)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, retaining each result until the next is materialized."""

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
