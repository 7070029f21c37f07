"""The insults here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from foldcensus.llm.toxicity import (
    Features,
    drop_toxic,
    fit_chain,
    fit_toxicity,
    sample_labelled_examples,
    predict_out_of_fold,
    with_keyword_categories,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
)

TOXIC_WORDS = {
    0: ["idiot", "clown", "moron"],
    1: ["scum", "trash"],
    2: ["grzfol", "Ŝnarkel", "plonq"],
}
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labeled_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 20 + doc_id % 70).split()
    for word in rng.choices(TOXIC_WORDS.get(doc_id % 12, [""]), k=2):
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(i, generate_labeled_text(i)) for i in range(1500)])


@pytest.fixture(scope="module")
def chain(spark, docs):
    labels = [(i, int(i % 12 in TOXIC_WORDS)) for i in range(1000)] + [
        (None, 1),
        (3, None),
        (0, 1),
    ]
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_predicts_categories_for_held_out_documents(docs, chain):
    scored_df = with_toxicity(docs.filter("doc_id >= 1000"), chain)
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    for row in scored_df.collect():
        category = row.doc_id % 12
        assert (row.p_insult > 0.5, row.p_degradation > 0.5) == (
            category == 0,
            category == 1,
        )
        assert row.rejected == (category in TOXIC_WORDS)
        assert row.p_profanity == 0


def test_final_classifier_uses_earlier_predictions(chain):
    _, insult_weight, degradation_weight, *_ = chain.links[-1].context_weights
    assert min(insult_weight, degradation_weight) > 1


def test_repeated_toxic_words_increase_score(chain):
    texts = pa.array([generate_text(7, 50) + " plonq" * n for n in (0, 1, 3, 9)])
    assert (np.diff(chain.predict(texts)[:, -1]) > 0).all()


def test_common_german_words_do_not_match_category_keywords(spark):
    examples_df = spark.createDataFrame(
        [("Die Lampe ist hell, du Idiot", 1)], ["text", "toxic"]
    )
    (row,) = with_keyword_categories(examples_df).collect()
    assert (row.insult, row.hostility, row.profanity) == (1, 0, 0)


def test_out_of_fold_predictions_do_not_leak_labels():
    # Each row has a unique term, which a model could use to memorize the row's label.
    row_ids = np.arange(200)
    labels = np.random.default_rng(0).random(200) < 0.1
    predictions = predict_out_of_fold(
        Features(row_ids, row_ids, np.zeros((200, 1))), labels, row_ids % 4, 200
    )
    assert all(np.ptp(predictions[row_ids % 4 == fold]) == 0 for fold in range(4))


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_text(spark, chain):
    non_toxic_df = documents(spark, EDGE_CASE_ROWS)
    toxic_df = documents(spark, [(None, f"{generate_text(1, 3000)} “IDIOT”, scum!")])
    assert sort_rows(
        drop_toxic(non_toxic_df.union(toxic_df), chain).collect()
    ) == sort_rows(non_toxic_df.collect())


def test_fits_annotated_categories_without_keywords(spark):
    rows = [
        (generate_labeled_text(i), i % 12 == 2, i % 12 in TOXIC_WORDS)
        for i in range(600)
    ]
    examples_df = spark.createDataFrame(
        rows, "text string, foreign boolean, rude boolean"
    )
    chain = fit_chain(examples_df, ["foreign", "rude"])
    scored_df = with_toxicity(
        documents(spark, [(1, "a plonq grzfol"), (2, "trash scum")]), chain
    )
    assert [(row.p_foreign > 0.5, row.rejected) for row in scored_df.collect()] == [
        (True, True),
        (False, True),
    ]


def test_training_sample_is_capped_at_max_examples(spark, docs):
    labels_df = spark.createDataFrame([(i, 0) for i in range(1000)], LABELS_SCHEMA)
    assert (
        sample_labelled_examples(docs, labels_df, ["toxic"], max_examples=70).count()
        == 70
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(5, 0), (6, 0)]])
def test_keeps_all_rows_when_labels_are_empty_or_single_class(spark, docs, labels):
    chain = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert drop_toxic(docs, chain).count() == 1500
