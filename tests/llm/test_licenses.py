"""Tests for license scanning, checked against brute-force sliding-window matching. All documents are synthetic."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from grantgraph.llm.jobs import document_licenses
from grantgraph.llm.license_templates import TEMPLATES
from grantgraph.llm.licenses import scan_licenses
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)


def tokenize_license(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def brute_force_license_matches(
    text: str, templates: list[tuple], min_dice: float
) -> list[tuple[float, str]]:
    words = tokenize_license(text)
    matches = []
    best_by_license = {}
    for name, template in templates:
        template_bigrams = set(pairwise(tokenize_license(template)))
        span = min(len(tokenize_license(template)), len(words)) - 1
        version = (
            re.search(r"( v?\d+\b)+", " ".join(tokenize_license(template)))[0]
            if name[-1].isdigit()
            else ""
        )
        for start in range(len(words) - span):
            window = words[start : start + span + 1]
            dice = (
                2
                * len(template_bigrams.intersection(pairwise(window)))
                / (len(set(pairwise(window))) + len(template_bigrams))
            )
            if dice >= min_dice and f"{version} " in f" {' '.join(window)} ":
                matches.append(((-dice, -span, name), range(start, start + span)))
    for rank, positions in sorted(matches, key=lambda match: match[0]):
        if not any(
            other_rank < rank and positions[len(positions) // 2] in other_positions
            for other_rank, other_positions in matches
        ):
            best_by_license.setdefault(rank[2], rank[0])
    return sorted((neg_dice, name) for name, neg_dice in best_by_license.items())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    templates = [*TEMPLATES[:-20:5], *TEMPLATES[-20:]]

    def apply_random_edits(template: str) -> str:
        words = re.findall(r"[^\W_]+", template)
        for _ in range(rng.randrange(3)):
            start, length_limit = rng.randrange(len(words) + 1), 2 + len(words) // 4
            words[start : start + rng.randrange(length_limit)] = [
                f"w{n}" for n in range(rng.randrange(length_limit))
            ]
        return " ".join(words)

    contexts = ["", "", "karo mite lu", *(template for _, template in templates[:3])]
    texts = [
        f"{rng.choice(contexts)} {apply_random_edits(template)} {rng.choice(contexts)}"
        for _, template in templates * 2
    ]
    result_df = scan_licenses(
        make_documents(spark, enumerate(texts)), templates, min_dice
    )
    for doc_id, findings in collect_sorted_rows(result_df, "doc_id", "findings"):
        expected = brute_force_license_matches(texts[doc_id], templates, min_dice)
        assert [
            (-finding["dice"], finding["license"]) for finding in findings
        ] == expected


def test_ignores_layout_and_requires_matching_version(spark):
    filler = generate_prose(random.Random(4), 200)
    bsd_text = max((t for name, t in TEMPLATES if name == "BSD-2-Clause"), key=len)
    cc_notice = "This work is licensed under a Creative Commons\nAttribution-NonCommercial-ShareAlike {} License"
    cases = {
        f"{filler}\n{bsd_text}\n{filler}": ["BSD-2-Clause"],
        f"{filler} {cc_notice.format('4.0 International')} {filler}": [
            "CC-BY-NC-SA-4.0"
        ],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        cc_notice.format("3.0 International"): ["CC-BY-NC-SA-3.0"],
        "Released under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Released under the GNU General Public License, version 9.": [],
        "Licensed under CC BY 4.0. Released under the ISC License. "
        * 500: ["CC-BY-4.0", "ISC"],
    }
    result_df = scan_licenses(make_documents(spark, enumerate(cases)))
    assert_rows(
        result_df.select("doc_id", "findings.license"), enumerate(cases.values())
    )


def test_detects_notices_at_any_position(spark):
    filler = generate_prose(random.Random(2), 100)
    mit_text = next(text for _, text in TEMPLATES if "hereby granted, free" in text)
    cases = {
        f"{filler}. RELEASED under the MIT Licence! {filler}": ["MIT"],
        f"# Copyright 2020 Nobody\n#\n{textwrap.indent(textwrap.fill(mit_text, 60), '# ')}\n#\n{filler}": [
            "MIT"
        ],
        f"Licensed under CC BY-NC 4.0.\n{filler}\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        f"{filler}\n" * 2000 + "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "Released under the Made-Up License. She studied at MIT and lost her driving license.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = [*enumerate(cases), (0, None), (None, "All rights reserved")]
    result_df = scan_licenses(with_colliding_columns(make_documents(spark, rows)))
    expected = [
        *enumerate(cases.values()),
        (0, ["MIT"]),
        (None, ["LicenseRef-All-Rights-Reserved"]),
    ]
    assert_rows(result_df.select("doc_id", "findings.license"), expected)
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_detects_multi_paragraph_license_in_long_file(spark):
    def make_header(name: str) -> str:
        template = max(
            (text for license_id, text in TEMPLATES if license_id == name), key=len
        )
        paragraphs = re.split(r"\s(?=[123]\. |THIS SOFTWARE IS)", template)
        return "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph, 70), "# ")
            for paragraph in paragraphs
        )

    filler = generate_prose(random.Random(3), 500)
    bsd2_header = make_header("BSD-2-Clause")
    bsd3_header = make_header("BSD-3-Clause")
    bsd2_fragmented = "\n\n\n".join(
        textwrap.wrap(" ".join(bsd2_header.replace("#", "").split()), 40)
    )
    cases = [
        (filler, bsd2_header),
        (filler, bsd3_header),
        ("\n\n".join(["karo mite"] * 1000), bsd2_fragmented),
    ]
    texts = [f"{context}\n\n{passage}\n\n{context}" for context, passage in cases]
    result_df = scan_licenses(make_documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(findings)"
    )
    expected = [
        ("BSD-2-Clause", bsd2_header),
        ("BSD-3-Clause", bsd3_header),
        ("BSD-2-Clause", bsd2_fragmented),
    ]
    assert_rows(
        result_df,
        [
            (doc_id, name, 1.0, passage.strip("# ."))
            for doc_id, (name, passage) in enumerate(expected)
        ],
    )


def test_sample_corpus_licenses_match_notices(spark, small_dir):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    rows = (
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            " AND ".join(
                sorted(
                    license_by_notice[notice]
                    for notice in license_by_notice
                    if notice in text
                )
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows(
        document_licenses(spark, small_dir).select("doc_id", "all_licenses"), expected
    )


def test_breaks_ties_by_name_and_accepts_empty_input(spark):
    templates = [("B", "ours alone"), ("A", "Ours, alone."), ("no bigram", "ours")]
    assert collect_sorted_rows(
        scan_licenses(make_documents(spark, [(1, "ours alone")]), templates), "license"
    ) == [("A",)]
    assert collect_sorted_rows(
        scan_licenses(make_documents(spark, [(1, "ours alone")]), []), "license"
    ) == [(None,)]
    assert scan_licenses(make_documents(spark, [])).count() == 0
