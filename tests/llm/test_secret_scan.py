"""Tests for secret scanning. All credentials in this module are fake."""

import re
from hashlib import sha256
from random import Random

from siteroll.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    scan_versions,
    secret_findings,
)
from siteroll.storage.tables import StoredTable
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, load_sample_texts

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "EXAMPLE0" * 2
# Simplified base rules, as kind -> (pattern, capture group, minimum group length).
REFERENCE_RULES = {
    "assign": (BASE_RULES[0].pattern, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def scan_with_base_rules(text: str | None) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_secret_findings_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        findings = scan_with_base_rules(text)
        spans = ",".join("%s:%d:%d" % finding for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in REFERENCE_RULES
        )
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert collect_sorted(secret_findings(spark, sample_dir)) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_handles_edge_case_rows_and_overlapping_matches(spark, tmp_path):
    rng = Random(1)
    parts = "token ToKeN toKen api_key = : ' \" abc x 😀 é \n".split(" ")
    parts += [" ", HEX, ACCESS, "AKIA"]
    rows = [(100 + n, "".join(rng.choices(parts, k=40))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (50, "token=token: abcdefg"),
        (50, f"{HEX} " * 20_000),
        (None, HEX),
    ]
    scanned_df = scan_versions(documents(spark, rows), tmp_path, rules=BASE_RULES)
    assert collect_sorted(scanned_df) == sort_rows(
        (doc_id, scan_with_base_rules(text)) for doc_id, text in rows
    )


def test_default_rules_extend_base_rules(spark, tmp_path):
    text = (
        f"-----BEGIN RSA PRIVATE KEY----- token=ghp_{'x' * 36} db://user:made-up@host "
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}"
    )
    (row,) = scan_versions(documents(spark, [(1, text)]), tmp_path).collect()
    kinds = [finding.kind for finding in row.findings]
    assert kinds == [
        "private_key",
        "assign",
        "service_token",
        "url_password",
        "web_token",
    ]


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "file string, revision int, text string"
        )
        results = collect_sorted(
            scan_versions(versions_df, tmp_path, ["file", "revision"], rules)
        )
        scanned_pairs_df = (
            StoredTable(spark, tmp_path)
            .read()
            .selectExpr("blob", "explode(rule_versions)")
        )
        return [
            [finding.kind for finding in row[2]] for row in results
        ], scanned_pairs_df.count()

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    assert scan(history, RULES) == ([["hex"], [], ["hex"]], 2 * len(RULES))
    history += [("c", 1, HEX), ("c", 2, ACCESS)]
    assert scan(history, RULES) == (
        [["hex"], [], ["hex"], ["hex"], ["access"]],
        3 * len(RULES),
    )
    updated_rules = [
        RULES[1],
        SecretRule("hex", "[0-9a-f]{40,}"),
        SecretRule("pin", r"pin \d+"),
    ]
    for _ in range(2):
        assert scan(history, updated_rules) == (
            [[], ["pin"], [], [], ["access"]],
            3 * len(RULES) + 6,
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert scan_versions(documents(spark, []), tmp_path).isEmpty()
