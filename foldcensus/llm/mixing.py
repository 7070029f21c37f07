"""Mix data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit within its target. The remainder is sampled
following Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): each document
gets an exponentially distributed key divided by its quality weight, and documents are selected in
ascending key order until the budget is reached.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from foldcensus.functions.numbers import sum_or_zero
from foldcensus.llm.columns import digest, document_text, let, share, split_words
from foldcensus.llm.steps import stored
from foldcensus.operators.joins import broadcast_if_small, skew_join
from foldcensus.operators.ranking import with_running_total

MIN_QUALITY = 1e-6

# The lookaheads rule out the most common characters before the slower Unicode class check.
_NON_PROSE_PATTERN = r"(?![a-z])(?! )[^ \p{Ll}\p{Lo}\p{M}]+"


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``others``."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(float(others)))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code-point order, nulls last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def prose_quality_weight(text: Column) -> Column:
    """Compute a cheap quality weight in [0, 1] that penalizes symbols, uppercase and repetition."""
    prose_length = length(regexp_replace(text, _NON_PROSE_PATTERN, ""))
    unique_word_ratio = let(
        split_words(text), lambda w: share(F.size(array_distinct(w)), F.size(w))
    )
    return share(prose_length, length(text)) ** 4 * least(
        2 * unique_word_ratio, lit(1.0)
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``source_no`` in code-point order, nulls last.

    Sources are range-partitioned so that each task sorts only one range.
    """
    sort_cols = ["unnamed", "source"]
    partitioned = sources.withColumn(
        "unnamed", col("source").isNull()
    ).repartitionByRange(*sort_cols)
    bucketed = stored(partitioned.withColumn("range", spark_partition_id()))
    numbered = with_running_total(
        bucketed, [], sort_cols, bucket=col("range"), weight=lit(1)
    )
    return numbered.select(*sources.columns, (col("running") - 1).alias("source_no"))


def compute_source_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to each source, allocating the budget by water-filling.

    ``sources`` must be materialized, with one row per source holding ``source_size`` and
    ``weight``. Sources below capacity all get the same number of words per unit of weight. Each
    iteration redistributes the budget that capped sources cannot use, until no further source
    reaches capacity. An iteration is one aggregation, so this scales to one source per document.
    """
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        # Sum as decimal because, unlike a sum of doubles, the result does not depend on row order.
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        remaining_words = (total_words if budget is None else budget) - capped_words
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _row_key() -> Column:
    return digest("doc_id", col("source").isNull(), "source", "text")


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), _row_key()), 12) + 0.5) / 2**52
    return -log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))


def plan_mix(
    docs: DataFrame,
    weights: Column,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``doc_id, source, text`` to include in the mix.

    A total of ``budget`` words, by default the corpus size, is allocated to sources in proportion
    to ``weights``, an expression over ``source``, ``source_no`` and ``source_size`` such as
    :func:`named_weights`. No source is repeated more than ``max_epochs`` times. ``quality`` is an
    expression over ``docs`` and defaults to :func:`prose_quality_weight`. Documents are never
    split, so a source can deviate from its target by at most half a document.

    Returns one row per input row, including duplicate rows and null ids. A null source is treated
    as a separate source. Texts with no words are never selected. A null, NaN or non-positive
    quality is treated as ``MIN_QUALITY``. The result is independent of partitioning and of other
    columns.
    """
    quality = (
        prose_quality_weight(document_text())
        if quality is None
        else quality.cast("double")
    )
    doc_stats = stored(
        docs.select(
            "doc_id",
            "source",
            digest("source").alias("source_key"),
            _row_key().alias("row_key"),
            F.size(split_words(document_text())).cast("long").alias("size"),
            _sampling_key(quality, seed).alias("draw"),
        )
    )
    sources = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    weighted = _with_source_index(sources).withColumn(
        "weight", greatest(weights, lit(0.0))
    )
    targets = compute_source_targets(
        stored(weighted.drop("source", "source_no")), budget, max_epochs
    )
    # Equal-width buckets on a log scale split a source regardless of the scale of its weights.
    bucket = floor(log("draw") * sqrt("n_docs") / 2)
    ranked = with_running_total(
        skew_join(doc_stats, broadcast_if_small(targets), ["source_key"]),
        keys=["source_key"],
        order=["draw", "row_key"],
        bucket=bucket,
        weight=col("size"),
    )
    size = col("size")
    target = col("target")
    source_size = col("source_size")
    full_epochs = floor(share(target, source_size))
    is_sampled = col("running") - size / 2 <= target - full_epochs * source_size
    copies = when(size > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, with all its columns, by the ``copies`` computed in :func:`plan_mix`.

    Rows with the same id, source and text are deduplicated, and an arbitrary one supplies all of
    their copies.
    """
    keyed_docs = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    copy_counts = plan.filter(col("copies") > 0).select("row_key", "copies")
    selected = keyed_docs.dropDuplicates(["row_key"]).join(copy_counts, "row_key")
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
