from fractions import Fraction
from random import Random

import pytest

from siteroll.llm.licenses import (
    PHRASES,
    TEMPLATES,
    license_findings,
    scan_licenses,
    split_words,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    load_sample_texts,
)

NOTICES = [
    (label, split_words(text)) for label, texts in TEMPLATES.items() for text in texts
]
STRIDE = max(len(words) for _, words in NOTICES)


def brute_force_license_scan(
    text: str | None, threshold: str = "0.9"
) -> tuple[int, list, list]:
    """Check every phrase at every word offset, and every template against every block."""
    words = split_words(text or "")
    phrase_matches = [
        (offset, label)
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
    ]
    template_matches = set()
    for offset in range(0, len(words), STRIDE):
        block = set(words[offset : offset + 2 * STRIDE])
        for label, template in NOTICES:
            containment = Fraction(
                len(block.intersection(template)), len(set(template))
            )
            if containment >= Fraction(threshold):
                template_matches.add((offset, label, float(containment)))
    return len(words), sorted(phrase_matches), sorted(template_matches)


def test_license_findings_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        word_count, phrase_matches, template_matches = brute_force_license_scan(text)
        offset_range = (
            (phrase_matches[0][0], phrase_matches[-1][0])
            if phrase_matches
            else (None, None)
        )
        labels = (
            ",".join(sorted({hit[1] for hit in hits}))
            for hits in (phrase_matches, phrase_matches + template_matches)
        )
        score = max((match[2] for match in template_matches), default=0.0)
        expected.append(
            (doc_id, word_count, len(phrase_matches), *offset_range, *labels, score)
        )
    assert collect_sorted(license_findings(spark, sample_dir)) == sorted(expected)
    assert any(row[5] != row[6] for row in expected)


@pytest.mark.parametrize("threshold", ["0.5", "0.9", "1"])
def test_prefilters_have_no_false_negatives(spark, threshold):
    rng = Random(4)
    rows = [*EDGE_CASE_ROWS, (6, "CC-BY cc\nby cc ÇC by All Rights Reserved")]
    for i in range(200):
        keep_probability = rng.choice([0.5, 0.8, 0.95, 1])
        notice = [
            word for word in rng.choice(NOTICES)[1] if rng.random() < keep_probability
        ]
        padding = make_text(i, rng.randrange(70)), make_text(-i, rng.randrange(70))
        rows.append(
            (100 + i, f"{padding[0]} {'\n# '.join(notice).upper()} {padding[1]}")
        )
    actual = collect_sorted(
        scan_licenses(documents(spark, rows), threshold=float(threshold))
    )
    assert actual == sort_rows(
        (doc_id, *brute_force_license_scan(text, threshold)) for doc_id, text in rows
    )
    assert sum(bool(row[3]) for row in actual) > 50


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
