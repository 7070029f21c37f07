"""Toxicity scoring with a chain of linear classifiers (Read et al., "Classifier Chains", 2011).

Each classifier predicts one category from a text's terms and the probabilities output by earlier
classifiers. Training uses out-of-fold predictions for those probabilities, so each classifier
learns how reliable its predecessors are on unseen texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    element_at,
    log,
    xxhash64,
    zeroifnull,
)

from foldcensus.llm.columns import document_text
from foldcensus.llm.steps import stored
from foldcensus.llm.terms import TokenizedWords, iter_text_batches, count_terms
from foldcensus.runtime import repartition_if_needed

MAX_EXAMPLES = 50_000
MAX_TERMS = 8192

# Keywords that assign a category to a text already labelled toxic. They must not be common words
# in another language, as "die" and "hell" are in German.
CATEGORY_KEYWORDS = {
    "insult": "idiot moron stupid dumb fool imbecile loser clown jerk pathetic ugly creep",
    "degradation": "scum trash garbage filth vermin parasite worthless disgusting subhuman vile",
    "hostility": "kill hurt destroy hate shut punch burn",
    "profanity": "damn crap bastard shit fuck asshole bitch",
}

_TERM_BITS = 40
_STEM_BYTES = 4
_MIN_EVIDENCE = 4.0
_MIN_ODDS_RATIO = 2.0
_TERM_PENALTY = 0.5
_CONTEXT_PENALTY = 0.5
# Class weight for toxic examples, which are rare compared with clean ones.
_POSITIVE_WEIGHT = 3.0
_N_ITERATIONS = 150
_ENCODED_SCHEMA = "draw long, truth array<int>, terms array<int>, emphasis array<float>, length double"


class Features(NamedTuple):
    """Sparse term features in COO format, plus one dense ``context`` row per text.

    Text ``row[i]`` contains vocabulary index ``term[i]``, with sublinear term frequency
    ``emphasis[i] = 1 + log(count)``.
    """

    row: np.ndarray
    term: np.ndarray
    context: np.ndarray
    emphasis: np.ndarray | float = 1.0

    def plus(self, column: np.ndarray) -> "Features":
        """Return a copy with ``column`` appended to the dense features."""
        return self._replace(context=np.column_stack([self.context, column]))


class CategoryClassifier(NamedTuple):
    """A logistic regression model for one category."""

    term_weights: np.ndarray
    context_weights: np.ndarray
    bias: float

    def predict(self, features: Features) -> np.ndarray:
        """Return the category's probability for each text."""
        logit = self.bias + features.context @ self.context_weights
        term_scores = self.term_weights[features.term] * features.emphasis
        logit += np.bincount(features.row, term_scores, len(logit))
        return 0.5 + 0.5 * np.tanh(logit / 2)


@dataclass(frozen=True)
class ClassifierChain:
    """A chain with one classifier per category. The last category is the overall label."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of probabilities per text, with columns in ``categories`` order."""
        features = _extract_features(texts, self.vocabulary)
        for classifier in self.links:
            features = features.plus(classifier.predict(features))
        return features.context[:, -len(self.links) :]


def _extract_terms(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``row, term, count`` for the distinct words and stems of each text."""
    hashes = np.concatenate([words.hashes(), words.stem_hashes(_STEM_BYTES)])
    return count_terms(np.tile(words.row, 2), hashes, _TERM_BITS)


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    rows, terms, counts, lengths = [], [], [], []
    for text_batch in iter_text_batches(texts):
        words = TokenizedWords(text_batch)
        row, term, count = _extract_terms(words)
        vocab_index = np.searchsorted(vocabulary, term)
        in_vocab = np.append(vocabulary, -1)[vocab_index] == term
        rows.append(row[in_vocab] + sum(map(len, lengths)))
        terms.append(vocab_index[in_vocab])
        counts.append(count[in_vocab])
        lengths.append(words.per_text)
    # Long texts match more toxic terms by chance; a length feature lets the model offset this.
    log_length = np.log1p(np.concatenate(lengths) / 1000)
    log_tf = 1 + np.log(np.concatenate(counts), dtype=np.float32)
    return Features(
        np.concatenate(rows), np.concatenate(terms), log_length[:, None], log_tf
    )


def _fit_classifier(
    features: Features, labels: np.ndarray, train_mask: np.ndarray, n_terms: int
) -> CategoryClassifier:
    """Fit a regularized logistic regression on the ``train_mask`` rows using projected Adam.

    Term weights are sparse and non-negative, so adding benign words cannot cancel out a slur.
    """
    n_context = features.context.shape[1]
    n_positive = labels[train_mask].sum()
    if n_positive in (0, train_mask.sum()):
        return CategoryClassifier(np.zeros(n_terms), np.zeros(n_context), -np.inf)
    weights, mean, variance = np.zeros((3, n_terms + n_context + 1))
    weights[-1] = np.log(n_positive / (train_mask.sum() - n_positive))
    sample_weights = np.where(labels, _POSITIVE_WEIGHT, 1) * train_mask
    for step in range(1, _N_ITERATIONS + 1):
        classifier = CategoryClassifier(
            weights[:n_terms], weights[n_terms:-1], weights[-1]
        )
        error = (classifier.predict(features) - labels) * sample_weights
        term_errors = error[features.row] * features.emphasis
        gradient = np.concatenate(
            [
                np.bincount(features.term, term_errors, n_terms) + _TERM_PENALTY,
                error @ features.context
                + _CONTEXT_PENALTY * classifier.context_weights,
                [error.sum()],
            ]
        )
        mean = 0.8 * mean + 0.2 * gradient
        variance = 0.95 * variance + 0.05 * gradient**2
        direction = (
            mean / (1 - 0.8**step) / (np.sqrt(variance / (1 - 0.95**step)) + 1e-9)
        )
        weights = weights - 0.5 * (1 - step / (_N_ITERATIONS + 1)) * direction
        weights[:n_terms] = weights[:n_terms].clip(min=0)
    return CategoryClassifier(weights[:n_terms], weights[n_terms:-1], weights[-1])


def predict_out_of_fold(
    features: Features, labels: np.ndarray, folds: np.ndarray, n_terms: int
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted on the other folds."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        classifier = _fit_classifier(features, labels, folds != fold, n_terms)
        predictions[folds == fold] = classifier.predict(features)[folds == fold]
    return predictions


def _select_vocabulary(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most significantly over-represented in positives of any category."""
    examples = examples.select("text", array_max("truth").alias("positive"))
    prior = examples.agg(avg("positive")).first()[0]
    if prior in (None, 0, 1):
        return np.zeros(0, np.int64)

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["positive"].to_numpy()
            for text_batch in iter_text_batches(batch["text"]):
                row, term, _ = _extract_terms(TokenizedWords(text_batch))
                terms, inverse, n_docs = np.unique(
                    term, return_inverse=True, return_counts=True
                )
                n_pos = np.bincount(inverse[labels[row] == 1], minlength=len(terms))
                labels = labels[len(text_batch) :]
                yield pa.record_batch(
                    {"term": terms, "hits": n_pos, "misses": n_docs - n_pos}
                )

    n_pos, n_neg = col("hits"), col("misses")
    rate = n_pos / (n_pos + n_neg)
    llr = n_pos * log(rate / prior) + n_neg * zeroifnull(log((1 - rate) / (1 - prior)))
    top_terms = (
        examples.mapInArrow(count_by_class, "term long, hits long, misses long")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .filter(
            (n_pos * (1 - prior) >= _MIN_ODDS_RATIO * n_neg * prior)
            & (llr >= _MIN_EVIDENCE)
        )
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash; return ``text`` and a 0/1 column per category.

    Label rows with a null id or category are ignored. Conflicting labels for an id resolve to 1.
    """
    sampled_labels = (
        labels.select("doc_id", *categories)
        .dropna()
        .groupBy("doc_id")
        .agg(*(F.max(col(name).cast("int")).alias(name) for name in categories))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", document_text().alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")


def with_keyword_categories(
    examples: DataFrame,
    label_col: str = "toxic",
    keywords: Mapping[str, str] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Derive per-category labels for examples annotated only with ``label_col``.

    A positive example belongs to every category for which it contains a keyword. Keywords are used
    only for labelling: all weights are learned, and the last classifier handles toxic texts that
    match no keyword.
    """

    def category_label(words: str) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(words.split())})s?\b"
        return ((col(label_col) == 1) & document_text().rlike(pattern)).cast("int")

    return examples.withColumns(
        {name: category_label(words) for name, words in keywords.items()}
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit one classifier per category, in order, on ``text`` and the category's 0/1 column.

    Texts are deduplicated to prevent leakage between folds. Terms are counted on the executors;
    at most ``max_examples`` rows over ``max_terms`` terms are collected to the driver for fitting.
    A category without both positive and negative examples always gets probability 0.
    """
    labels = array(*(zeroifnull(F.max(col(name).cast("int"))) for name in categories))
    deduplicated = examples.groupBy(document_text().alias("text")).agg(
        labels.alias("truth")
    )
    deduplicated = repartition_if_needed(stored(deduplicated))
    vocabulary = _select_vocabulary(deduplicated, max_terms)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, context, log_tf = _extract_features(batch["text"], vocabulary)
            offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "truth": batch["truth"],
                    "terms": pa.ListArray.from_arrays(offsets, term.astype(np.int32)),
                    "emphasis": pa.ListArray.from_arrays(offsets, log_tf),
                    "length": context[:, 0],
                }
            )

    sample = (
        deduplicated.withColumn("draw", xxhash64("text"))
        .mapInArrow(encode_batches, _ENCODED_SCHEMA)
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    terms = sample["terms"].combine_chunks()
    features = Features(
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy().astype(np.int64),
        sample["length"].to_numpy()[:, None],
        sample["emphasis"].combine_chunks().flatten().to_numpy(),
    )
    targets = (
        sample["truth"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    folds = sample["draw"].to_numpy() % n_folds
    models = []
    for labels in targets.T:
        models.append(
            _fit_classifier(
                features, labels, np.ones(len(labels), bool), len(vocabulary)
            )
        )
        if len(models) < len(categories):
            features = features.plus(
                predict_out_of_fold(features, labels, folds, len(vocabulary))
            )
    return ClassifierChain(tuple(categories), vocabulary, tuple(models))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ClassifierChain:
    """Fit a chain of the keyword categories followed by ``toxic``, from ``doc_id, toxic`` labels."""
    examples = with_keyword_categories(
        sample_labelled_examples(docs, labels, ["toxic"], max_examples)
    )
    return fit_chain(examples, [*CATEGORY_KEYWORDS, "toxic"], max_examples=max_examples)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(chain.categories)
        return pa.ListArray.from_arrays(offsets, chain.predict(texts).ravel())

    return predict(document_text())


def with_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_{category}`` column per category and a ``rejected`` flag.

    A row is rejected if the last category's probability is at least ``threshold``. Rows are scored
    independently on their full text, without a shuffle, so ids may be null or duplicated. Null
    text is scored as an empty string. Existing columns with the same names are overwritten.
    """
    probabilities = _predict_probabilities(chain)
    scores = {f"p_{name}": probabilities[i] for i, name in enumerate(chain.categories)}
    return docs.withColumns(
        scores | {"rejected": element_at(probabilities, -1) >= threshold}
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`with_toxicity` would reject, leaving columns unchanged."""
    return docs.filter(element_at(_predict_probabilities(chain), -1) < threshold)
