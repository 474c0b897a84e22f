"""Tests for license scanning against brute-force template matching."""

import random
import re

import pytest

from keyrelay.llm import queries, words
from keyrelay.llm.license_scan import LicenseScanner, bands_needed, scan_licenses
from keyrelay.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import make_documents_df, random_text
from tests.support import collect_rows

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, 5, 0.8, 1e-6)


def containment(template: str, text: str) -> float:
    template_terms, text_terms = (
        re.findall(r"[^\W_]+", part.lower()) for part in (template, text)
    )
    shingle_size = min(5, len(template_terms))
    template_terms, text_terms = (
        set(zip(*(tokens[i:] for i in range(shingle_size))))
        for tokens in (template_terms, text_terms)
    )
    return len(template_terms & text_terms) / len(template_terms)


def test_band_count_is_minimal_for_false_negative_bound():
    bands = bands_needed(0.35, 2, 1e-6)
    assert (1 - 0.35**2) ** bands <= 1e-6 < (1 - 0.35**2) ** (bands - 1)


def test_scan_matches_brute_force_containment():
    # Generate synthetic licenses of varying length and insert copies with random word edits.
    sizes = (1, 3, 5, 7, 9, 14, 20, 25, 35, 60, 200, 1500)
    templates = [Template(f"L{size}", random_text(size, size)) for size in sizes]
    rng = random.Random(0)
    texts = []
    for i in range(600):
        license_words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(2 + len(license_words) // 15)):
            license_words[rng.randrange(len(license_words))] = rng.choice(
                ["changed", "", "two words"]
            )
        texts.append(
            " ".join(
                [
                    random_text(10_000 + i, i % 50),
                    *license_words,
                    random_text(9999, i % 3),
                ]
            )
        )
    match_count = 0
    for text, matches in zip(
        texts, LicenseScanner(templates, 5, 0.8, 1e-6).scan(texts), strict=True
    ):
        scores = {
            template.license_id: containment(template.text, text)
            for template in templates
        }
        expected = {name: score for name, score in scores.items() if score >= 0.8}
        assert {match.license_id: match.containment for match in matches} == expected
        match_count += len(expected)
    assert 200 < match_count < 550


def test_each_template_matches_only_its_own_license(scanner):
    texts = [
        f"{random_text(1, 30)}\n{template.text.upper()}\n{random_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, scanner.scan(texts)):
        assert [(m.license_id, m.containment) for m in matches] == [
            (template.license_id, 1)
        ]


def test_detects_license_from_body_text_without_notice(scanner):
    excerpts = {
        "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization
            obtaining a copy of the software and accompanying documentation covered by this license
            (the "Software") to use, reproduce, display, distribute, execute, and transmit the
            Software, and to prepare derivative works of the Software""",
        "CC0-1.0": """2. Waiver. To the greatest extent permitted by, but not in contravention of,
            applicable law, Affirmer hereby overtly, fully, permanently, irrevocably and
            unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related
            Rights and associated claims and causes of action""",
        "EPL-2.0": """ "Modified Works" shall mean any work in Source Code or other form that
            results from an addition to, deletion from, or modification of the contents of the
            Program, including, for purposes of clarity any new file in Source Code form that
            contains any contents of the Program.""",
    }
    elements = dict(
        BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
    )
    for variant in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
        name = "-".join(map(elements.get, variant.split("-")))
        excerpts[
            f"CC-{variant}-4.0"
        ] = f"""By exercising the Licensed Rights (defined below), You
            accept and agree to be bound by the terms and conditions of this Creative Commons
            {name} 4.0 International Public License ("Public License")."""
    actual = [
        [match.license_id for match in matches]
        for matches in scanner.scan([*excerpts.values()])
    ]
    assert actual == [[license_id] for license_id in excerpts]


def test_reports_all_licenses_with_character_offsets(scanner):
    text = "Ünï 😀 “All rights\n# reserved”; or released under the MIT license!"
    (matches,) = scanner.scan([text])
    spans = [text[match.start : match.end] for match in matches]
    assert spans == ["All rights\n# reserved", "released under the MIT license"]


def passage(license_id: str) -> str:
    return next(t.text for t in TEMPLATES if t.license_id == license_id).rstrip(".")


@pytest.mark.parametrize("words_between", [0, 3, 500])
@pytest.mark.parametrize(
    "declared",
    [
        ("GPL-2.0", "GPL-3.0"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("MIT", "MIT", "ISC", "MIT"),
    ],
)
def test_each_notice_has_its_own_span(scanner, declared, words_between):
    text = f". {random_text(0, words_between)}\n".join(map(passage, declared))
    (matches,) = scanner.scan([text])
    actual = [(match.license_id, text[match.start : match.end]) for match in matches]
    assert actual == [(license_id, passage(license_id)) for license_id in declared]


def test_ignores_distant_mention_of_related_license(scanner):
    text = f"See the GNU Affero General Public License. {random_text(0, 500)} {passage('GPL-3.0')}"
    assert [match.license_id for match in scanner.scan([text])[0]] == ["GPL-3.0"]


def test_notice_split_by_other_text_is_a_single_match(scanner):
    text = passage("MIT").replace(" to deal ", f" {random_text(0, 500)} to deal ")
    [[match]] = scanner.scan([text])
    assert match == ("MIT", containment(passage("MIT"), text), 0, len(text))


def test_word_tokenization_is_independent_of_block_size(monkeypatch):
    text = random_text(0, 100)
    expected = words.Words(text)
    monkeypatch.setattr(words, "BLOCK_CHARACTERS", 16)
    assert words.Words(text).hashes.tolist() == expected.hashes.tolist()
    assert words.Words(text).starts.tolist() == expected.starts.tolist()


def test_sample_corpus_matches_reference(spark, sample, corpus):
    expected = {
        doc_id: sorted(
            name for notice, name in NOTICES.items() if containment(notice, text) >= 0.8
        )
        for doc_id, text in corpus
    }
    assert sum(map(bool, expected.values())) > 10
    assert (
        dict(queries.license_notices(spark, sample.path).drop("matches").collect())
        == expected
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, odd):
    corpus = odd + [(77, odd[-1][1] + " All rights reserved")] * 2
    rows = collect_rows(scan_licenses(make_documents_df(spark, corpus)))
    assert len(rows) == len(corpus)
    end_offsets = [
        (row["doc_id"], match["end"]) for row in rows for match in row["matches"]
    ]
    assert end_offsets == [(77, len(corpus[-1][1]))] * 2


def test_empty_corpus_and_empty_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "text")]), [Template("blank", "...")]
    )
    assert result_df.collect() == [(1, [], [])]
