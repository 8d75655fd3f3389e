import math
from collections import Counter

import pytest

from cepmill.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from cepmill.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus
from tests.support import make_df

# The copyright holders and years in these notices are fictional.
MIT_FILE = """Copyright (c) 2031 Example Makers. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
LGPL_HEADER = """/* Copyright 2031 Example Makers
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() {}
"""


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark):
    cases = [
        ("a/LICENSE", MIT_FILE, "MIT", 0),
        ("a/src/deep/main.c", "int main() {}", "MIT", 0),
        ("a/src/lib.c", LGPL_HEADER, "LGPL-2.1", 2),
        ("a/vendor/COPYING.txt", "GNU GENERAL PUBLIC LICENCE\nVersion 3", "GPL-3.0", 3),
        ("/a//vendor/./x/y.c", None, "GPL-3.0", 3),
        ("a/vendored/z.c", "I lost my driving license on the way home.", "MIT", 0),
        (
            "a/odd/LICENSE.md",
            "Released under the Purple Banana License.",
            UNRECOGNISED,
            6,
        ),
        ("a/odd/z.c", "", UNRECOGNISED, 6),
        ("a/src/license_check.py", "pass", "MIT", 0),
        (
            "b/notes.txt",
            "words\n" * 200_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            9,
        ),
        ("b/secret.txt", "All rights reserved.", ALL_RIGHTS_RESERVED, 10),
        (
            "b/tag.rs",
            "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
            "Apache-2.0",
            11,
        ),
        ("c/LICENSE-1", None, UNRECOGNISED, 12),
        ("c/LICENSE-2", "ISC License", "ISC", 13),
        ("c/LICENSE-3", "MIT License", "MIT", 14),
        ("c/x", "", "ISC", 13),
        (None, "nothing", None, None),
        *(("b/awkward", text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    paths, texts, *expected = zip(*cases)
    actual = collect_sorted_by_id(scan_licenses(make_corpus(spark, texts, path=paths)))
    assert [(row["license"], row["declared_in"]) for row in actual] == list(
        zip(*expected)
    )
    assert [actual[i]["basis"] for i in (0, 1, 2, 16)] == [
        "own",
        "inherited",
        "own",
        None,
    ]


def test_detects_every_standard_template_as_a_notice(spark):
    licenses, notices = zip(*standard_templates(spark).collect())
    texts = [f"# {notice}\n\nsome text" for notice in notices]
    actual = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, texts, path=["notes.txt"] * len(texts)))
    )
    assert tuple(row["license"] for row in actual) == licenses


def test_detects_template_without_license_keywords(spark):
    templates = make_df(
        spark, "license string, text string", [("Staff", "For staff eyes only")]
    )
    texts = [
        "Minutes\nFor staff eyes only!\nWe met at noon.",
        "Only we met.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, texts, path=["a.txt"] * len(texts)), templates)
    )
    assert [row["license"] for row in actual] == ["Staff", *[None] * (len(texts) - 1)]


def test_cosine_similarity_with_custom_templates_and_skewed_directory(
    spark, tight_limits
):
    templates = [
        ("A", "red red license"),
        ("B", "blue license"),
        ("C", None),
        (None, "red"),
    ]
    notice = "my red red red license"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        doc_freq = {
            term: sum(term in count_terms(t) for _, t in templates[:2])
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(term_freq)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, term_freq in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    expected_cosine = sum(
        w * compute_tfidf(templates[0][1])[term]
        for term, w in compute_tfidf(notice).items()
    )
    paths = ["LICENSE", *(f"d{i % 10}/x" for i in range(60))]
    files = make_corpus(spark, [notice, *"x" * 60], path=paths)
    actual = collect_sorted_by_id(
        scan_licenses(
            files, make_df(spark, "license string, text string", templates * 2)
        )
    )
    assert [(row["license"], row["cosine"]) for row in actual] == [
        ("A", pytest.approx(expected_cosine))
    ] * 61
