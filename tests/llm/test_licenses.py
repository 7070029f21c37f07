import re

import pytest

from foldcensus.llm.license_rules import NOTICE, RULES, TITLE, parse_rules
from foldcensus.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plans,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "mit",
    "This is NOT released under the MIT license": "denied",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0+",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "the GNU Affero\n * General Public License": "agpl",
    "# GNU General Public License as published by the Free Software Foundation, either version 3\n"
    "# of the License, or (at your option) any later version.": "gpl-3.0+",
    "Dual: Apache License, Version 2.0 or the MIT License": "apache-2.0,mit",
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
    "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or "
    "promote products": "bsd-3-clause",
    "The name of the author may not be used to endorse or promote products": "bsd-3-clause",
    "and/or other materials provided with the distribution.\n\n"
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": "bsd-2-clause",
    "such that the Copyright Holder maintains some semblance of artistic control": "artistic",
    "It can be redistributed under CNRI's Python 1.6 license.": "cnri-python",
    "Copyright (c) 2021 Somebody. Tous droits réservés.": "all-rights-reserved,copyright",
    "/* SPDX-License-Identifier: MIT-0 */": "mit-0",
    "# SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
    "SPDX-License-Identifier: LicenseRef-Example": "custom",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "of this software and associated documentation files": "mit",
    "Permission is hereby granted, free of charge, to any person or organization\n"
    "obtaining a copy of the software": "bsl-1.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose\n"
    "with or without fee is hereby granted, provided that": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public\n"
    " * License, v. 2.0.": "mpl-2.0",
    "1. The origin of this software must not be misrepresented;": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "You may use it under the same terms as Perl itself.": "artistic",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "<https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html>": "lgpl-2.1",
    "https://creativecommons.org/publicdomain/zero/1.0/": "cc0",
    "Eclipse Public License - v 2.0": "epl-2.0",
    "GPLv2 with the Classpath Exception": "classpath,gpl-2.0",
    "It is no longer distributed under the GNU General Public License.": "denied",
    "Submit license plates, the apache helicopter, MIT licenses, the general public": "",
    "Ich komme mit dem Zug": "",
}


def detect_licenses_brute_force(
    text: str | None, rules=RULES
) -> tuple[int, list[tuple]]:
    words = re.findall(LICENSE_WORD_PATTERN, (text or "").encode().lower().decode())
    normalized, matches = " ".join(words), []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            start = normalized.count(" ", 0, match.start())
            span = set(range(start, start + len(match[0].split())))
            matches.append((span, rule_index, rule.evidence.priority))

    def is_suppressed(span: set, rule_index: int, priority: int) -> bool:
        return any(
            (p > priority and s & span)
            or (p == priority and (s > span or s == span and n < rule_index))
            for s, n, p in matches
        )

    spans = [
        (min(span), max(span) + 1, n, is_suppressed(span, n, p))
        for span, n, p in matches
    ]
    return len(words), sorted(spans)


def get_detection_spans(row) -> list[tuple]:
    return [
        (match.start, match.end, match.rule, match.suppressed)
        for match in row.detections
    ]


def test_assigns_most_specific_license_labels(spark):
    rows = scan_licenses(
        documents(spark, list(enumerate(LICENSE_STATEMENTS)))
    ).collect()
    assert [",".join(row.labels) for row in rows] == list(LICENSE_STATEMENTS.values())
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_prefiltered_scan_matches_brute_force(spark):
    rows = [
        *enumerate(LICENSE_STATEMENTS),
        (99, generate_text(0, 20_000) + " ".join(LICENSE_STATEMENTS) * 3),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    assert_native_plans([get_physical_plan(scanned_df)])
    assert "Exchange" not in get_physical_plan(scanned_df)
    actual = [
        (row.doc_id, row.n_words, get_detection_spans(row))
        for row in scanned_df.collect()
    ]
    expected = [(row[0], *detect_licenses_brute_force(row[1])) for row in rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    title_rules = parse_rules(
        TITLE, "first b a b\nsecond b a b\ninner b b\nbeside c b c"
    )
    rules = [*title_rules, *parse_rules(NOTICE, "weak d c d e\napart f f")]
    (row,) = scan_licenses(documents(spark, [(1, "A, b; c d e f")]), rules).collect()
    assert row.labels == ["apart", "beside", "first"]


def test_detects_all_mentions_in_long_repetitive_text(spark):
    (row,) = scan_licenses(documents(spark, [(1, "MIT license " * 30_000)])).collect()
    assert [match.start for match in row.detections] == list(range(0, 60_000, 2))


def expand_pattern(parsed_pattern) -> list[str]:
    """Return a sample string for each branch of a parsed regex, with and without optional parts."""
    texts = [""]
    for opcode, argument in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                options = [chr(argument)]
            case "NOT_LITERAL":
                options = ["x"]
            case "RANGE":
                options = [chr(argument[0])]
            case "IN":
                options = expand_pattern(argument[:1])
            case "BRANCH":
                options = [
                    text for branch in argument[1] for text in expand_pattern(branch)
                ]
            case "MAX_REPEAT":
                options = expand_pattern(argument[2]) + [""] * (argument[0] == 0)
            case "ASSERT_NOT":
                options = [""]
            case unsupported:
                pytest.fail(f"cannot spell out {unsupported}")
        texts = [text + option for text in texts for option in options]
    return texts


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        for text in expand_pattern(re._parser.parse(rule.pattern)):
            assert text == " ".join(re.findall(LICENSE_WORD_PATTERN, text)), rule
            assert set(rule.keywords) & set(text.split()), (rule, text)
