from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from foldcensus.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    plan_mix,
    prose_quality_weight,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

SOURCES = ["a"] * 40 + ["B"] * 2 + ["c"] * 12 + ["d"] + ["e"] * 5 + [None] * 4
ROWS = [
    (i, generate_text(i, 5 + i % 90), SOURCES[i % len(SOURCES)]) for i in range(640)
] + EDGE_CASE_ROWS


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return plan_mix(documents(spark, ROWS), cyclic_weights(5, 2, 1)).collect()


def test_targets_match_iterative_redistribution(plan):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    expected = [(i, len(split_words(text)), sizes[source]) for i, text, source in ROWS]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_computes_targets_for_many_sources_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {f"host{i}.example": 1 + 5000 // (i + 1) for i in range(3000)} | {None: 7}
    rows = [
        (i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(documents(session, rows), cyclic_weights(5, 2, 1)).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_oversized_budget_uses_max_epochs(spark):
    plan_df = plan_mix(
        documents(spark, ROWS), named_weights({"a": 0}, others=0.1), budget=1e12
    )
    copy_counts = {
        (row.source == "a", row.copies) for row in plan_df.filter("size > 0").collect()
    }
    assert copy_counts == {(True, 0), (False, 3)}


def test_allocates_full_epochs_first_and_meets_target(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source and row.size]
        epochs = rows[0].target // rows[0].source_size
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2


def test_plan_is_independent_of_partitioning(spark, plan):
    repartitioned_plan_df = plan_mix(
        documents(spark, ROWS[::-1]).repartition(7), cyclic_weights(5, 2, 1)
    )
    assert sort_rows(repartitioned_plan_df.collect()) == sort_rows(plan)


def test_small_budget_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'web' AS source"
    )
    quality = array(lit(1.0), lit(4.0), lit(None))[col("doc_id") % 3]
    plan_df = plan_mix(docs, named_weights({"web": 1}), quality, budget=2000).filter(
        "copies > 0"
    )
    n_low, n_high, n_null = np.bincount(
        [row.doc_id % 3 for row in plan_df.collect()], minlength=3
    )
    assert (n_low + n_high, n_null) == (1000, 0)
    assert 3.2 < n_high / n_low < 4.8


def test_low_quality_text_gets_lower_weight_than_prose(spark):
    texts = [
        generate_text(1, 80),
        generate_text(1, 80).upper(),
        generate_text(1, 80).replace(" ", "$$$ "),
        "spam " * 80,
    ]
    docs = documents(spark, list(enumerate(texts)))
    prose_weight, *low_quality_weights = (
        row[0] for row in docs.select(prose_quality_weight(col("text"))).collect()
    )
    assert prose_weight > 3 * max(low_quality_weights)


def test_apply_mix_replicates_rows_according_to_plan(spark):
    docs = documents(spark, ROWS)
    plan_df = plan_mix(docs, named_weights({"books": 3, None: 1, "a": 0}, others=0.5))
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert sort_rows(mixed_df.select("doc_id", "source").collect()) == sort_rows(
        expected
    )
    assert "a" not in {source for _, source in expected}
