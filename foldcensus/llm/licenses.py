"""Rule-based license detection using only built-in Spark functions.

Text is normalized to lowercase words separated by single spaces, so rules are insensitive to case,
punctuation, comment markers and line breaks. A keyword prefilter runs each rule only on texts that
contain one of its keywords, and most texts contain none.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from foldcensus.functions.evaluation import evaluate_once
from foldcensus.llm.columns import ascii_lower, document_text, let, find_all_matches
from foldcensus.llm.license_rules import RULES, LicenseRule

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TABLE_SCHEMA = (
    "array<struct<rule int, label string, keywords array<string>, pattern string, "
    "evidence string, priority int, confidence double>>"
)


def _build_rule_table(rules: Sequence[LicenseRule]) -> Column:
    """Encode the rules as one literal, keeping the query plan small for any number of rules."""
    entries = [
        {
            "rule": rule_idx,
            "label": rule.label,
            "keywords": rule.keywords,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "evidence": rule.evidence.name,
            "priority": rule.evidence.priority,
            "confidence": rule.evidence.confidence,
        }
        for rule_idx, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(entries)), _RULE_TABLE_SCHEMA)


def _match_rule(normalized_text: Column, rule: Column) -> Column:
    """Return the matches of one rule as half-open ``[start, end)`` word spans."""

    def build_detection(start: Column, last: Column) -> Column:
        rule_fields = ("rule", "label", "evidence", "priority", "confidence")
        return struct(
            start.alias("start"),
            (last + 1).alias("end"),
            *(rule[c].alias(c) for c in rule_fields),
        )

    def extract_spans(words: Column) -> Column:
        def find_marker_positions(marker: str) -> Column:
            positions = transform(words, lambda word, i: when(word.contains(marker), i))
            return F.filter(positions, lambda pos: pos.isNotNull())

        return zip_with(
            find_marker_positions("<"), find_marker_positions(">"), build_detection
        )

    # Words never contain angle brackets, so these can mark the first and last word of each match.
    return let(
        split(regexp_replace(normalized_text, rule["pattern"], lit("<$0>")), " "),
        extract_spans,
    )


def _suppresses(other: Column, detection: Column) -> Column:
    """Check whether ``other`` suppresses ``detection``.

    Higher priority suppresses on any overlap. Equal priority suppresses only a contained span, with
    ties between identical spans broken by rule order.
    """
    overlaps = (other["start"] < detection["end"]) & (detection["start"] < other["end"])
    contains = (other["start"] <= detection["start"]) & (
        detection["end"] <= other["end"]
    )
    is_longer = other["end"] - other["start"] > detection["end"] - detection["start"]
    wins_tie = contains & (is_longer | (other["rule"] < detection["rule"]))
    higher_priority = other["priority"] > detection["priority"]
    same_priority = other["priority"] == detection["priority"]
    return (higher_priority & overlaps) | (same_priority & wins_tie)


def _resolve_overlaps(ordered: Column) -> Column:
    """Add a ``suppressed`` flag to each detection in an array sorted by start position.

    A rule matches at most once per starting word, so overlapping detections fall within a bounded
    window of the array. The cost is therefore linear in the number of detections, not quadratic.
    """
    max_span_length = array_max(transform(ordered, lambda d: d["end"] - d["start"]))

    def flag_detections(radius: Column) -> Column:
        def flag_detection(detection: Column, i: Column) -> Column:
            neighbors = F.slice(
                ordered, greatest(i + 1 - radius, lit(1)), 2 * radius + 1
            )
            is_suppressed = exists(
                neighbors, lambda other: _suppresses(other, detection)
            )
            return detection.withField("suppressed", is_suppressed)

        return transform(ordered, flag_detection)

    return let(max_span_length * size(array_distinct(ordered["rule"])), flag_detections)


def detect_licenses(words: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return all rule matches in an array column of lowercase words, sorted by position."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan(matched_keywords: Column) -> Column:
        def apply_rules(normalized_text: Column) -> Column:
            def rule_matches(rule: Column) -> Column:
                return arrays_overlap(rule["keywords"], matched_keywords) & rlike(
                    normalized_text, rule["pattern"]
                )

            matched_rules = F.filter(_build_rule_table(rules), rule_matches)
            return flatten(
                transform(
                    matched_rules, lambda rule: _match_rule(normalized_text, rule)
                )
            )

        detections = when(
            size(matched_keywords) > 0, let(array_join(words, " "), apply_rules)
        )
        return let(sort_array(detections.otherwise(array())), _resolve_overlaps)

    return let(array_distinct(F.filter(words, lambda word: word.isin(keywords))), scan)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each document.

    A detection holds its zero-based word span and its rule's index, label and evidence type. It is
    ``suppressed`` by an overlapping detection of higher priority, or by one of equal priority that
    contains it; for identical spans, the earlier rule takes precedence. ``labels`` holds the sorted
    distinct labels of the unsuppressed detections, and ``score`` is their maximum confidence, or 0.

    Each row is scanned in full and independently, without a shuffle, so ids may be null or
    duplicated. Null text is treated as empty. Other columns are ignored.
    """
    words = find_all_matches(ascii_lower(document_text()), LICENSE_WORD_PATTERN)
    scanned = docs.select("doc_id", evaluate_once(words).alias("words")).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        evaluate_once(detect_licenses(col("words"), rules)).alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct(unsuppressed["label"])),
            "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )
