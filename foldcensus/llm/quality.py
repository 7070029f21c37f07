"""Document quality scoring with weak supervision, using built-in Spark functions.

Each rule is a labeling function that checks one text metric and votes good, votes bad or abstains.
No labels are needed: expectation-maximization (Dawid and Skene, 1979) uses the agreement between
rules to estimate each rule's accuracy on good and bad documents. Documents are classified by
posterior probability, so a single unreliable rule cannot reject one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    exp,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldcensus.functions.evaluation import evaluate_once
from foldcensus.llm.columns import (
    WORD_PATTERN,
    array_sum,
    document_text,
    let,
    sequence_from_one,
    share,
    split_words,
)
from foldcensus.llm.steps import stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Common English, German, French and Spanish stop words.
STOP_WORDS = """
the of and to a in is that it for was on are as with be by this
der die das und zu den von mit ist nicht des ein dem als für
le la les de et un une du que qui pour sur par au avec
el los las y en del se por con para es su una
""".split()

# Lexical diversity is measured over fixed-size spans so that it does not depend on text length.
_SPAN_WORDS = 50
# Large character classes are slow to match, so these patterns exclude common characters first.
_NON_LETTER_PATTERN = r"(?![a-z])(?! )[^\p{L}\p{M}\s]"
# Matches from a word's first digit, symbol or mid-word capital to the end of the word.
_IRREGULAR_WORD_PATTERN = (
    r"(?![a-z])(?![ .,])"
    r"""[^;:!?'"’“”()\-\s\p{Ll}\p{Lo}\p{M}](?<!(?<!\p{L})\p{Lu})\S*+"""
)

# Smooth each rule with this many pseudo-counts at the prior accuracies to stabilize small corpora.
_PRIOR_VOTES = 10
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_GOOD_SHARE = 0.8
_MAX_EM_ITERATIONS = 500


@dataclass(frozen=True)
class QualityRule:
    """Labeling function that applies thresholds to the ratio ``part / whole``.

    Votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold.
    Abstains between the two, or when ``whole`` is below ``min_whole``.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float
    min_whole: int = 5

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain."""
        sign = 1 if self.good > self.bad else -1
        signed_ratio = sign * share(col(self.part), col(self.whole))
        return (
            when(col(self.whole) < self.min_whole, 0)
            .when(signed_ratio >= sign * self.good, 1)
            .when(signed_ratio <= sign * self.bad, -1)
            .otherwise(0)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=0.02, bad=0.15),
    QualityRule(
        "non_letters", "n_non_letters", "word_chars", good=0.1, bad=0.25, min_whole=200
    ),
    QualityRule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.3),
    QualityRule("punctuation_runs", "n_mark_runs", "n_words", good=0.02, bad=0.15),
    QualityRule("odd_words", "n_odd_words", "n_words", good=0.1, bad=0.3),
    QualityRule("long_words", "word_chars", "n_words", good=8, bad=12),
    QualityRule("short_words", "word_chars", "n_words", good=3.5, bad=2.5),
    QualityRule(
        "stop_words", "n_stop_words", "n_words", good=0.1, bad=0.03, min_whole=40
    ),
    QualityRule("stutter", "n_stutters", "n_words", good=0.05, bad=0.25),
    QualityRule("echo", "n_echoes", "n_words", good=0.08, bad=0.25),
    QualityRule("local_variety", "n_locally_new", "n_words", good=0.7, bad=0.55),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", good=0.05, bad=0.25),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4, min_whole=3
    ),
    QualityRule(
        "sentence_ends", "n_closed_lines", "n_lines", good=0.7, bad=0.2, min_whole=3
    ),
    QualityRule("fragments", "n_words", "n_lines", good=8, bad=3),
)


def _window_hashes(word_hashes: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words (a power of two) by combining its halves' hashes."""
    if width == 1:
        return word_hashes
    half = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = greatest(size(half_hashes) - half, lit(0))
        left, right = (
            F.slice(half_hashes, start, n_windows) for start in (1, half + 1)
        )
        return zip_with(left, right, lambda a, b: a.bitwiseXOR(shiftleft(b, half)))

    return let(_window_hashes(word_hashes, half), combine_halves)


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return array_sum(transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS))))

    def count_repeats(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    return let(_window_hashes(word_hashes, WINDOW_WORDS), count_repeats)


def _metric_columns(
    text: Column, words: Column, hashes: Column, lines: Column
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_repeats_at_lag(lag: int) -> Column:
        return size(F.filter(hashes, lambda word, i: word == get(hashes, i - lag)))

    def count_distinct_in_span(span_number: Column) -> Column:
        span = F.slice(hashes, (span_number - 1) * _SPAN_WORDS + 1, _SPAN_WORDS)
        return size(array_distinct(span))

    span_numbers = sequence_from_one(ceil(size(words) / _SPAN_WORDS).cast("int"))
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(hashes),
        "n_lines": size(lines),
        "n_closed_lines": size(
            F.filter(
                lines, lambda line: F.right(line, lit(4)).rlike(r"[.!?。:]\p{P}?\s*$")
            )
        ),
        "n_non_letters": count_matches(_NON_LETTER_PATTERN),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_mark_runs": count_matches(r"(\p{Punct})\1++"),
        "n_odd_words": count_matches(_IRREGULAR_WORD_PATTERN),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_stutters": count_repeats_at_lag(1),
        "n_echoes": count_repeats_at_lag(2),
        "n_locally_new": array_sum(transform(span_numbers, count_distinct_in_span)),
    }


def compute_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return each document's quality metrics, plus ``passthrough_col`` aliased as ``carried``."""
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = (
        docs.select(passthrough_col.alias("carried"), document_text().alias("text"))
        .withColumn("words", evaluate_once(split_words(text)))
        .withColumn(
            "hashes", evaluate_once(transform("words", lambda word: xxhash64(word)))
        )
        .withColumn("lines", evaluate_once(lines))
    )
    metrics = _metric_columns(text, *map(col, ("words", "hashes", "lines")))
    fields = (metric.cast("long").alias(name) for name, metric in metrics.items())
    return tokenized_df.select("carried", inline(array(struct(*fields))))


@dataclass(frozen=True)
class LabelModel:
    """Estimated accuracy of each rule on good and bad documents, plus the class prior."""

    rules: Sequence[QualityRule]
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray
    good_share: float

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and each rule's weights for a good vote and a bad vote.

        Rules that perform worse than chance are ignored rather than inverted.
        """
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(on_good / (1 - on_bad)).clip(min=0),
            np.log((1 - on_good) / on_bad).clip(max=0),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metrics."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            lit([float(bad), 0.0, float(good)])[rule.vote() + 1]
            for rule, good, bad in zip(self.rules, good_weights, bad_weights)
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def estimate_accuracies(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximization on the rows of ``votes``, weighted by ``counts``."""
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)

    def smoothed_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_VOTES * prior) / (total + _PRIOR_VOTES)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            rules,
            smoothed_rate(
                good_counts @ good_votes,
                good_counts @ (good_votes + bad_votes),
                _PRIOR_ON_GOOD,
            ),
            smoothed_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes + bad_votes),
                _PRIOR_ON_BAD,
            ),
            float(smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)),
        )

    # Initialize by halving the probability per bad vote. This fixes which latent class is "good".
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(_MAX_EM_ITERATIONS):
        model = m_step(counts * posterior, counts * (1 - posterior))
        prior, good_weights, bad_weights = model.log_odds()
        prev_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-6:
            break
    return model


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from the metrics of all documents.

    Rows with identical metrics are deduplicated so that a large group of duplicates is not learned
    as a class. Only one count per vote pattern is collected to the driver: at most
    ``3 ** len(rules)`` rows.
    """
    vote_pattern = sum(
        (rule.vote() + 1).cast("long") * 3**i for i, rule in enumerate(rules)
    )
    pattern_counts_df = (
        metrics_df.drop("carried").distinct().groupBy(vote_pattern).count()
    )
    codes, counts = (
        np.array(sorted(pattern_counts_df.collect()), np.int64).reshape(-1, 2).T
    )
    return estimate_accuracies(
        rules, codes[:, None] // 3 ** np.arange(len(rules)) % 3 - 1, counts
    )


def _apply_label_model(
    metrics_df: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = (when(rule.vote() < 0, rule.name) for rule in model.rules)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (model.probability() >= min_probability),
            "quality": model.probability(),
            "objections": concat_ws(",", *failed_rules),
        }
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``quality``, ``objections`` and ``kept`` for each row.

    ``objections`` lists the rules that voted bad. ``base_failed`` is true if the text has fewer
    than ``MIN_WORDS`` words (too short to score reliably), or if more than ``MAX_REPEAT_PERCENT``
    of its words are in repeated windows. Any other document is kept if its quality is at least
    ``min_probability``. The text is read once and never shuffled.

    Null text is treated as empty. Duplicate rows and rows with null ids each produce an output row.
    Other columns are ignored.
    """
    metrics_df = stored(compute_quality_metrics(docs, col("doc_id")))
    scored_df = _apply_label_model(
        metrics_df, fit_label_model(metrics_df, rules), min_probability
    )
    return scored_df.withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged.

    Metrics are computed twice to avoid a shuffle.
    """
    metrics_df = compute_quality_metrics(docs, struct("*"))
    scored_df = _apply_label_model(
        metrics_df, fit_label_model(metrics_df, rules), min_probability
    )
    return scored_df.filter("kept").select("carried.*")
