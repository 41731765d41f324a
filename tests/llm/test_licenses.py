"""Tests for license scanning. The copyright holders and modified license texts are fictitious."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from textwrap import indent

import pytest

from hallwatch.llm.jobs import license_scan
from hallwatch.llm.license_templates import standard_templates
from hallwatch.llm.licenses import scan_licenses
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    prose,
    read_corpus_table,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, **options):
    return [
        tuple(row)[1:]
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def get_license_text(license_name):
    return max(
        (text for name, text in standard_templates() if name == license_name), key=len
    )


def dice_coefficient(*texts):
    left_bigrams, right_bigrams = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in texts
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_template_pruning_matches_brute_force(spark, threshold):
    rng = Random(3)

    def generate_phrase():
        return " ".join(rng.choices("abcd", k=rng.randint(1, 14)))

    def find_best_match(text):
        text_bigrams = set(pairwise(text.split()))
        candidates = (
            (name, set(pairwise(template.split()))) for name, template in templates
        )
        matches = (
            (
                2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams)),
                len(bigrams),
                name,
            )
            for name, bigrams in candidates
            if bigrams
        )
        dice, _, name = max(matches)
        return (name, dice, [name]) if dice >= threshold else (None, None, [])

    templates = [(f"T{i}", generate_phrase()) for i in range(25)]
    texts = [generate_phrase() for _ in range(400)]
    expected = list(map(find_best_match, texts))
    assert any(name for name, *_ in expected)
    assert (
        scan_texts(spark, texts, templates=templates, threshold=threshold) == expected
    )


def test_distinguishes_each_template_from_similar_licenses_inside_comment(spark):
    names, texts = zip(*standard_templates(), strict=True)
    actual = scan_texts(
        spark,
        [
            f"{prose(1, 300)}\n{indent(text, '# ', bool)}\n{prose(2, 300)}"
            for text in texts
        ],
    )
    assert actual == [(name, 1, [name]) for name in names]


def test_detects_modified_notices_anywhere_in_text(spark):
    bsd_text = max(
        (text for name, text in standard_templates() if name == "BSD-3-Clause"), key=len
    )
    texts = [
        "Copyright 2020 Nobody Ltd. All Rights Reserved.\n\n"
        + bsd_text.replace("the copyright holder", "Nobody Ltd"),
        prose(3, 100_000) + ". RELEASED  under\tthe *MIT* Licence",
        "The MIT licence is short, and all its rights are reserved for nobody.\nReleased under the Made-Up License.",
    ]
    modified, trailing, mention_only = scan_texts(spark, texts)
    assert modified[2] == ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]
    assert (trailing, mention_only) == (("MIT", 1, ["MIT"]), (None, None, []))


def test_detects_license_with_modified_first_and_last_words_in_long_text(spark):
    texts, expected = [], []
    for name in ("LGPL-2.1", "MIT", "BSD-3-Clause"):
        modified = re.sub(
            r"^\w+|\w+\.$",
            "Altered",
            get_license_text(name).replace("program", "library"),
        )
        texts += [
            separator.join([prose(1, 1000), modified, prose(2, 1000)])
            for separator in ("\n\n", " ")
        ]
        expected += [
            (
                name,
                dice_coefficient(
                    modified.replace("Altered", ""), get_license_text(name)
                ),
                [name],
            )
        ] * 2
    assert scan_texts(spark, texts) == expected


def test_detects_adjacent_licenses_without_matching_similar_ones(spark):
    license_texts = [
        get_license_text("LGPL-2.1").replace("program", "library"),
        get_license_text("GPL-3.0"),
        get_license_text("BSD-3-Clause"),
    ]
    text = "\n".join(
        [
            prose(1, 300),
            *license_texts,
            "Released under\nthe ISC License",
            prose(2, 300),
        ]
    )
    assert scan_texts(spark, [text])[0][2] == [
        "BSD-3-Clause",
        "GPL-3.0",
        "ISC",
        "LGPL-2.1",
    ]


@pytest.mark.parametrize("template_words, line_words", [(12, 3), (32, 1)])
def test_best_span_matches_brute_force(spark, template_words, line_words):
    rng = Random(5)
    template = " ".join(rng.choices("abcdef", k=template_words))
    texts = [
        [" ".join(rng.choices("abcdefg", k=line_words)) for _ in range(40)]
        for _ in range(60)
    ]
    best_scores = [
        max(
            dice_coefficient(" ".join(text[start:stop]), template)
            for start, stop in combinations(range(41), 2)
        )
        for text in texts
    ]
    separator = "\n" if line_words > 1 else " "
    actual = scan_texts(
        spark, map(separator.join, texts), templates=[("T", template)], threshold=0.5
    )
    assert min(best_scores) < 0.5 < max(best_scores)
    assert [dice for _, dice, _ in actual] == [
        dice if dice >= 0.5 else None for dice in best_scores
    ]


def test_edge_cases_produce_one_row_per_document(spark):
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    actual = count_rows_by(scan_licenses(documents(spark, rows)), "doc_id", "dice")
    assert actual == Counter({(1, None): len(EDGE_CASE_TEXTS), (None, 1): 2})
    assert scan_texts(spark, []) == [] and scan_texts(spark, ["a b"], templates=[]) == [
        (None, None, [])
    ]


def test_job_detects_notices_without_shuffles_joins_or_python_udfs(spark):
    result_df = license_scan(spark, corpus_dir())
    assert not re.search("Exchange|Python|Arrow|Join", get_query_plan(result_df))
    lines_by_doc = {
        row["doc_id"]: row["text"].splitlines()
        for row in read_corpus_table("documents")
    }
    expected = {
        doc_id: sorted({NOTICES[line] for line in NOTICES.keys() & lines})
        for doc_id, lines in lines_by_doc.items()
    }
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "licenses").collect()) == expected
    )
