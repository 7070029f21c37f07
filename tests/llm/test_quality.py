"""The junk texts here are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from foldcensus.llm.quality import (
    RULES,
    drop_low_quality,
    estimate_accuracies,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plans,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    split_words,
)

HIGH_QUALITY_DOCS = [
    (i, "\n".join(generate_text(i * 9 + k, 20 + i % 30) for k in range(4)))
    for i in range(150)
]
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split() for _ in range(4)),
]
LOW_QUALITY_DOCS = [
    (1000 + i, TEXT_CORRUPTIONS[i % 4](generate_text(5000 + i, 60 + i)))
    for i in range(40)
]


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_implementation(spark, stored_plans):
    passage = generate_text(1, 15)
    texts = [
        *("a " * n for n in (7, 8, 9, 19, 40_000)),
        *(f"{passage} {generate_text(2, n)} {passage}" for n in (69, 70, 71)),
        "x\nx\n\n\n \n \nx \nx\r\n#*$%&|<>\nx",
        "ab c d e f g h i a bc d e f g h i",
    ]
    rows = [*enumerate(texts), *LOW_QUALITY_DOCS, *EDGE_CASE_ROWS]
    scored_df = score_quality(documents(spark, rows))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    expected = [(row[0], *compute_expected_counts(row[1])) for row in rows]
    assert sort_rows(scored_df.select(columns).collect()) == sort_rows(expected)
    assert scored_df.filter("base_failed AND kept").isEmpty()
    assert_native_plans([*stored_plans, get_physical_plan(scored_df)])


def test_counts_punctuation_and_irregular_words(spark):
    text = " Élan, naïve\tcamelCase\x0bb4 (ok) wait...\r\nno\u00a0break $$ "
    row = score_quality(documents(spark, [(1, text)])).first()
    assert (row.n_words, row.n_capitals, row.n_mark_runs) == (8, 2, 2)
    assert (row.n_non_letters, row.n_odd_words) == (10, 4)


def test_rejects_low_quality_docs_but_tolerates_single_rule_failure(spark):
    unpunctuated = (500, HIGH_QUALITY_DOCS[7][1].replace(".", ""))
    scored_df = score_quality(
        documents(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, unpunctuated])
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {i for i, row in rows_by_id.items() if row.kept} == {
        500,
        *dict(HIGH_QUALITY_DOCS),
    }
    assert rows_by_id[500].objections == "sentence_ends"


@pytest.mark.parametrize(
    "extra",
    [
        [],
        [(500, HIGH_QUALITY_DOCS[7][1].replace(".", ""))] * 100,
        LOW_QUALITY_DOCS * 20,
    ],
)
def test_preserves_high_quality_rows_regardless_of_corpus_composition(spark, extra):
    result_df = drop_low_quality(documents(spark, HIGH_QUALITY_DOCS + extra))
    expected_df = documents(
        spark, [row for row in HIGH_QUALITY_DOCS + extra if row[0] < 1000]
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected_df.collect())


def test_estimates_rule_accuracies_without_labels():
    rng, shape = np.random.default_rng(0), (40_000, 5)
    accuracy_on_good = [0.98, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.7, 0.9, 0.85, 0.6, 0.55]
    is_good = rng.random((shape[0], 1)) < 0.7
    is_correct = rng.random(shape) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random(shape) < 0.8)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
