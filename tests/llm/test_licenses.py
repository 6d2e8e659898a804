"""Tests for license detection on synthetic documents, with pruning checked against a brute-force comparison."""

import random
from itertools import pairwise

import pytest

from deedbook.llm import jobs
from deedbook.llm.licenses import (
    UNKNOWN_LICENSE,
    LicenseTemplate,
    load_templates,
    with_license_notices,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, create_df, generate_text

pytestmark = pytest.mark.scenario


def scan(spark, texts, **options):
    docs_df = corpora.with_clashing_columns(
        create_df(spark, [(None, text) for text in texts])
    )
    return [
        row.notices
        for row in with_license_notices(
            docs_df.selectExpr("*", "1 AS notices"), **options
        ).collect()
    ]


def test_distinguishes_each_embedded_template_from_similar_licenses(spark):
    templates = load_templates()
    prefix = generate_text(1, 200) + "\n"
    texts = [
        f"{prefix}{template.text.strip()}\n{generate_text(2, 200)}"
        for template in templates
    ]
    expected = [
        [(license_id, 1, len(prefix), len(prefix) + len(text.strip()))]
        for license_id, text in templates
    ]
    assert scan(spark, texts) == expected


def test_handles_reworded_repeated_and_missing_notices(spark):
    mit_text = max(
        (text for license_id, text in load_templates() if license_id == "MIT"), key=len
    )
    cases = {
        "// " + mutate_text(mit_text, 1, 5).upper().replace(",", ",\n//"): ["MIT"],
        "released  under the MIT Licence": ["MIT"],
        "(c) 2020 Nobody. All rights reserved. Licensed under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{generate_text(1, 50_000)}\n"
        + "Released under the MIT License.\n" * 300: ["MIT"] * 300,
        "Licensed under the Apache License, Version 1.1.": [UNKNOWN_LICENSE],
        "The license of the MIT museum shop was under review.": [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert [
        [notice.license for notice in notices] for notices in scan(spark, cases)
    ] == list(cases.values())
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved."], templates=[]) == [[]]


def test_identifies_license_file_without_notice_and_older_license_version(spark):
    apache_heading = """
                     Apache License
               Version 2.0, January 2004
            https://www.apache.org/licenses/

        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
    """
    older_gfdl_notice = """Permission is granted to copy, distribute and/or modify this manual under the terms of the GNU Free
        Documentation License, Version 1.2 or any later version published by the Free Software Foundation; with no
        Invariant Sections, no Front-Cover Texts and no Back-Cover Texts."""
    actual = scan(spark, [apache_heading + generate_text(1, 1500), older_gfdl_notice])
    assert [[notice.license for notice in notices] for notices in actual] == [
        ["Apache-2.0"],
        ["GFDL-1.2"],
    ]


def test_detects_common_notices_that_differ_from_templates(spark):
    mit_text = max(
        (text for license_id, text in load_templates() if license_id == "MIT"), key=len
    )
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "Copyright 2020 Example Corp, all rights reserved": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "The code (not the data) is distributed under the Apache License, version 2, like its parent.": [
            "Apache-2.0"
        ],
        "Our tool is licensed under the GNU General Public License v3.0.": ["GPL-3.0"],
        "Photo by Kim, licensed under CC BY-NC 3.0.": [UNKNOWN_LICENSE],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": [
            UNKNOWN_LICENSE
        ],
        "This project is licensed under the terms of the Example License.": [
            UNKNOWN_LICENSE
        ],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "/* spdx-license-identifier: (mit AND (GPL-2.0+ WITH Linux-syscall-note)) */": [
            "MIT",
            "GPL-2.0+",
        ],
        "SPDX-License-Identifier: MIT-0\nor not": ["MIT-0"],
        "SPDX-License-Identifier: BSD-2-Clause-Patent.": ["BSD-2-Clause-Patent"],
        mit_text.replace("\n\n", "\n" + "la la la\n" * 20_000): ["MIT"],
    }
    assert [
        [notice.license for notice in notices] for notices in scan(spark, cases)
    ] == list(cases.values())


def test_breaks_ties_by_closest_length_then_position_then_license_id(spark):
    templates = [
        LicenseTemplate("B", "a b c"),
        LicenseTemplate("A", "a b c"),
        LicenseTemplate("0", "c d e"),
    ]
    templates += [
        LicenseTemplate("Long", "x y x y x"),
        LicenseTemplate("Short", "x y x"),
    ]
    actual = scan(spark, ["a b c d e", "x y x"], templates=templates)
    assert actual == [[("A", 1, 0, 5)], [("Short", 1, 0, 5)]]


def test_size_based_pruning_misses_no_matching_window(spark):
    rng, texts, expected = random.Random(0), [], []
    templates = [
        LicenseTemplate(f"L{size}", " ".join(f"w{size}x{n}" for n in range(size)))
        for size in range(3, 40, 3)
    ]
    for seed in range(200):
        license_id, text = rng.choice(templates)
        words = mutate_text(text, seed, rng.randint(0, 3)).split()
        template_bigrams = set(pairwise(text.split()))
        best_score = 0
        for filler in (
            generate_text(seed, seed % 5).split(),
            ["la", "di"] * rng.choice([0, 0, 60]),
        ):
            position = rng.randint(0, len(words))
            words[position:position] = filler
        for start in range(len(words)):
            window_bigrams = set()
            for bigram in pairwise(words[start:]):
                window_bigrams.add(bigram)
                best_score = max(
                    best_score,
                    2
                    * len(window_bigrams & template_bigrams)
                    / (len(window_bigrams) + len(template_bigrams)),
                )
        texts.append(" ".join(words))
        expected.append([license_id] if best_score >= 0.7 else [])
    actual = scan(spark, texts, templates=templates, threshold=0.7)
    assert [[notice.license for notice in notices] for notices in actual] == expected
    assert 50 < sum(map(bool, expected)) < 190


def test_job_identifies_licenses_in_sample_data(spark):
    license_by_notice = {
        "GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "the MIT License.": "MIT",
        "Apache License, Version 2.0.": "Apache-2.0",
    }
    docs = corpora.read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = {
        doc_id: next(
            (
                license_id
                for notice, license_id in license_by_notice.items()
                if notice in text
            ),
            None,
        )
        for doc_id, text in docs
    }
    actual = jobs.license_notices(spark, corpora.get_sample_folder("sf0.01")).collect()
    assert {row.doc_id: row.license for row in actual} == expected
    assert set(expected.values()) > set(license_by_notice.values())
