"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each distinct text is a *blob*, identified by its SHA-256. A persistent ledger records which rule
versions each blob has been scanned with, and their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to every path. Copies, renames
and unchanged history cost one hash each, and editing a rule reruns only that rule.

Everything is a DataFrame operation; no Python runs on the executors. The ledger stores offsets,
never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.llm.corpus import read_table, text_or_empty
from siteroll.llm.skew import join_skewed_groups
from siteroll.storage.scratch import materialize, resolve_output_dir, scratch_tables
from siteroll.storage.tables import StoredTable


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    Matches are leftmost-first and non-overlapping. A match whose ``group`` is shorter than
    ``min_length`` is filtered out afterwards, so it still suppresses any overlapping match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule is edited."""
        return (
            int.from_bytes(hashlib.sha256(repr(astuple(self)).encode()).digest()[:7])
            + 2**56
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "service_token", r"(?:gh[opsur]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def scan_versions(
    versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each row's ``keys``, such as path and revision, with the ``findings`` in its text.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are
    sorted by start, then by rule order. The ledger in ``ledger_dir`` is created or appended to.

    Texts are scanned in full regardless of length; null is treated as empty and has no findings.
    Keys may be null or duplicated: each row gets the findings for its own text. Other columns are
    ignored regardless of name, and empty input produces empty output.
    """
    spark = versions.sparkSession
    ledger = StoredTable(spark, ledger_dir)
    rules = list(dict.fromkeys(rules))
    texts = versions.select(
        F.struct(*keys).alias("path"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    ).withColumn("holder", F.xxhash64("path"))
    paths = materialize(texts.drop("text"), "blob-paths")
    with scratch_tables(spark, "blobs") as checkpoint:
        agg_exprs = F.min("holder").alias("holder"), F.count("*").alias("group_size")
        blobs = checkpoint(paths.groupBy("blob").agg(*agg_exprs))
        unscanned = checkpoint(_find_unscanned_blobs(blobs, ledger, rules))
        if not (ledger.exists() and unscanned.isEmpty()):
            # Include "holder" in the join key so that duplicates of a blob don't skew one task.
            ledger.append(_scan_blobs(texts.join(unscanned, ["blob", "holder"]), rules))
        blob_findings = _collect_findings(ledger.read(), rules).join(
            blobs.drop("holder"), "blob"
        )
        blob_findings = materialize(blob_findings, "blob-findings")
    findings = F.coalesce("findings", F.array()).alias("findings")
    return join_skewed_groups(paths, blob_findings, ["blob"], "left").select(
        "path.*", findings
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's findings as ``kind:start:end``, with counts and a digest of base kinds.

    Pass the ``ledger_dir`` of an earlier run to scan only what has changed since.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_versions(
        docs, resolve_output_dir(spark, "secret-ledger", ledger_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: StoredTable, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that need scanning, each with its pending ``rule_versions``."""
    pending_versions = F.lit([rule.version for rule in rules]).cast("array<long>")
    if ledger.exists():
        scanned_versions = F.flatten(F.collect_list("rule_versions")).alias("seen")
        blobs = blobs.join(
            ledger.read().groupBy("blob").agg(scanned_versions), "blob", "left"
        )
        pending_versions = F.array_except(
            pending_versions, F.coalesce("seen", F.array())
        )
    candidates = blobs.select("blob", "holder", pending_versions.alias("rule_versions"))
    return candidates.filter(F.size("rule_versions") > 0)


def _scan_blobs(unscanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return new ledger rows: ``blob``, ``rule_versions`` and any ``spans``."""

    def extract_matches(rule: SecretRule) -> Column:
        is_pending = F.array_contains("rule_versions", rule.version)
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        return F.when(is_pending, matches).alias(f"matches_{rule.version}")

    matched = unscanned.select(
        "blob", "rule_versions", "text", *map(extract_matches, rules)
    )
    spans = F.flatten(
        F.array(
            *(
                _compute_match_spans(rule, F.col(f"matches_{rule.version}"))
                for rule in rules
            )
        )
    )
    return matched.select("blob", "rule_versions", spans.alias("spans")).distinct()


def _compute_match_spans(rule: SecretRule, matches: Column) -> Column:
    """Compute spans by summing gap and match lengths, as no built-in returns all match offsets."""
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    candidates = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias("secret"),
        _prefix_sums(segment_lengths, F.size(matches)).alias("end"),
    )
    spans = F.transform(
        F.filter(
            candidates, lambda candidate: F.length(candidate.secret) >= rule.min_length
        ),
        lambda candidate: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (candidate.end - F.length(candidate.match)).alias("start"),
            candidate.end.alias("end"),
        ),
    )
    return F.when(F.size(matches) > 0, spans).otherwise(F.array())


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending would be quadratic in ``count``."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(count))), values, add_shifted)


def _collect_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted findings of the current rules for each blob that has any."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "number", "end")))
    findings = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.element_at(kinds, span.number).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans = ledger.select("blob", F.inline("spans")).withColumn(
        "number", rule_position.cast("int")
    )
    return spans.filter("number > 0").groupBy("blob").agg(findings.alias("findings"))
