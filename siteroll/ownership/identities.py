"""Entity resolution: identify partner records that refer to the same person.

The registry exposes only six digits of a tax id, which unrelated people can share, and some records
have a placeholder id or no name. No single field identifies a person, so these rules apply:

1. Records with the same digits and normalized name match, allowing for typos.
2. A name with abbreviated or omitted middle names matches the full name with the same digits.
3. A record missing the digits or the name matches a known person on other attributes: the same
   company, the same age range and city, or the same age range and an otherwise unique name.

A record is linked to a person only if there is exactly one candidate. Records with different digits
or different complete ids are never merged, and typos are not corrected across different age ranges.
A false positive is more harmful than a missed match. Pairwise comparison is limited to distinct
spellings, with the digits as the blocking key; every other step is a lookup by key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.identifiers import has_cnpj_format
from siteroll.functions.names import (
    name_key,
    with_middle_initials,
    without_middle_names,
)
from siteroll.functions.sites import is_head_office
from siteroll.functions.text import extract_digits, null_if_empty
from siteroll.operators.joins import salted_join
from siteroll.ownership.stakes import LEGAL_ENTITY
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import CheckpointFn, materialize, scratch_tables

RECORD_COLUMNS = [
    "cnpj_basico",
    "tipo_socio",
    "nome_socio",
    "cnpj_cpf_socio",
    "faixa_etaria",
]

# Columns that an incomplete record must share with a known person, in priority order.
MATCH_RULES = {
    "name_and_company": ["name", "cnpj_basico"],
    "id_and_company": ["digits", "cnpj_basico"],
    "name_age_and_city": ["name", "age", "city"],
    "id_age_and_city": ["digits", "age", "city"],
    "name_and_age": ["name", "age"],
}

# Captures the six visible digits of a masked id, or the same six of a complete id, unless all six
# are identical.
_VISIBLE_DIGITS_PATTERN = r"\A(?:(?=\d{11}\z)\d{3}|(?=\d{6}\z))(?!(\d)\1{5})(\d{6})"

# Fuzzy matching allows one edit per _LETTERS_PER_EDIT characters, up to _MAX_EDIT_DISTANCE.
_LETTERS_PER_EDIT = 8
_MAX_EDIT_DISTANCE = 2

MatchKeys = Mapping[str, Sequence[Column | str]]


def resolve_persons(partners: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each distinct record of a person in a company.

    ``records`` counts the source partner rows, and ``matched_by`` names the matching rule.
    Remaining records with the same name, age range and city are grouped as ``namesakes``; the rest
    are ``unmatched``. Ids are hashes of the match attributes, so they are stable across runs.
    """
    name, digits = F.col("name"), F.col("digits")
    is_complete = name.isNotNull() & digits.isNotNull()
    is_short_name = name == with_middle_initials(name)
    with scratch_tables(partners.sparkSession, "identities") as checkpoint:
        records = checkpoint(_build_person_records(partners, sites, checkpoint))
        complete_records = checkpoint(
            _correct_typos(records.filter(is_complete), checkpoint)
        )
        full_names = complete_records.filter(~is_short_name)
        short_names = _match_known_persons(
            complete_records.filter(is_short_name),
            {"id_and_initials": [digits, name], "id_and_short_name": [digits, name]},
            full_names,
            {
                "id_and_initials": [digits, with_middle_initials(name)],
                "id_and_short_name": [digits, without_middle_names(name)],
            },
            checkpoint,
        )
        known_persons = checkpoint(
            _split_by_complete_id(full_names.unionByName(short_names), checkpoint)
        )
        incomplete_records = _match_known_persons(
            records.filter(~is_complete),
            MATCH_RULES,
            known_persons,
            MATCH_RULES,
            checkpoint,
        )
        resolved = _split_by_complete_id(
            known_persons.unionByName(incomplete_records), checkpoint
        )
        return materialize(
            resolved.select(*RECORD_COLUMNS, "records", "person_id", "matched_by"),
            "persons",
        )


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partner records to person ids, handling masked or missing ids and name variants."""
    registry = Registry.from_parquet(spark, data_dir)
    return resolve_persons(registry.partners, registry.sites)


def _hash_columns(*columns: str) -> Column:
    return F.md5(F.to_json(F.struct(*columns)))


def _build_person_records(
    partners: DataFrame, sites: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Deduplicate person records and derive an initial ``person_id`` from each record's values."""
    partner_id = F.col("cnpj_cpf_socio")
    name = F.col("name")
    is_company = F.coalesce(
        F.col("tipo_socio") == LEGAL_ENTITY, has_cnpj_format(partner_id)
    )
    head_office_cities = (
        sites.filter(is_head_office())
        .groupBy("cnpj_basico")
        .agg(F.min("cod_municipio").alias("city"))
    )
    matched_by = F.col("matched_by")
    all_digits = extract_digits(partner_id)
    digits = null_if_empty(F.regexp_extract(all_digits, _VISIBLE_DIGITS_PATTERN, 2))
    return (
        partners.filter(~is_company.eqNullSafe(True))
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("records"))
        .join(checkpoint(head_office_cities), "cnpj_basico", "left")
        .withColumns(
            {
                "record_id": _hash_columns(*RECORD_COLUMNS),
                "name": name_key(F.col("nome_socio")),
                "digits": digits,
                "complete_id": F.when(
                    digits.isNotNull() & (all_digits != digits), all_digits
                ),
                "age": null_if_empty(F.trim("faixa_etaria")),
            }
        )
        .withColumn(
            "matched_by",
            F.when(name.isNotNull() & F.col("digits").isNotNull(), "id_and_name")
            .when(name.isNotNull() & F.col("city").isNotNull(), "namesakes")
            .otherwise("unmatched"),
        )
        .withColumn(
            "person_id",
            F.when(matched_by == "id_and_name", _hash_columns("digits", "name"))
            .when(matched_by == "namesakes", _hash_columns("name", "age", "city"))
            .otherwise(F.col("record_id")),
        )
    )


def _correct_typos(records: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each name to its most frequent fuzzy match with the same digits and a compatible age."""
    name = F.col("name")
    canonical_name = F.col("usual.name")
    age = F.col("own_age")
    records = records.withColumn("own_age", F.coalesce("age", F.lit("")))
    spellings = checkpoint(
        records.groupBy("digits", "name")
        .agg(F.count("*").alias("count"), F.collect_set("own_age").alias("ages"))
        .withColumn("words", F.size(F.split(name, " ")))
    )
    sort_key = F.struct("count", "name")
    known_ages = F.array_remove("ages", "")
    candidates = spellings.select(
        "digits", "words", sort_key.alias("usual"), known_ages.alias("seen")
    )
    max_edits = F.least(
        F.floor(F.length(name) / _LETTERS_PER_EDIT), F.lit(_MAX_EDIT_DISTANCE)
    )
    corrections = (
        salted_join(spellings, candidates, ["digits", "words"])
        .filter(F.col("usual") > sort_key)
        .filter(
            F.levenshtein(name, canonical_name, _MAX_EDIT_DISTANCE).between(
                1, max_edits
            )
        )
        .withColumn("own_age", F.explode("ages"))
        .filter((age == "") | (F.size("seen") == 0) | F.array_contains("seen", age))
        .groupBy("digits", "name", "own_age")
        .agg(F.max("usual").alias("usual"))
    )
    rule = F.when(canonical_name.isNotNull(), "id_and_similar_name").otherwise(
        F.col("matched_by")
    )
    return (
        records.join(checkpoint(corrections), ["digits", "name", "own_age"], "left")
        .withColumns({"name": F.coalesce(canonical_name, name), "matched_by": rule})
        .withColumn("person_id", _hash_columns("digits", "name"))
        .drop("usual", "own_age")
    )


def _split_by_complete_id(records: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Split any ``person_id`` that has conflicting complete ids.

    Each complete id gets its own ``person_id``, and the records without one share another.
    """
    records = checkpoint(records)
    has_conflict = (F.min("complete_id") < F.max("complete_id")).alias("is_split")
    persons = (
        records.dropna(subset="complete_id").groupBy("person_id").agg(has_conflict)
    )
    split_person_id = F.when(
        F.col("is_split"), _hash_columns("person_id", "complete_id")
    )
    return (
        records.join(checkpoint(persons.filter("is_split")), "person_id", "left")
        .withColumn("person_id", F.coalesce(split_person_id, "person_id"))
        .drop("is_split")
    )


def _match_known_persons(
    records: DataFrame,
    record_rules: MatchKeys,
    known_persons: DataFrame,
    person_rules: MatchKeys,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Link each record to a known person using the first rule that yields a unique match."""
    record_keys = _build_match_keys(records, record_rules, "record_id")
    unique_candidates = checkpoint(
        _build_match_keys(known_persons, person_rules, "person_id")
        .join(checkpoint(record_keys.select("key").distinct()), "key", "left_semi")
        .groupBy("key")
        .agg(
            F.min("person_id").alias("holder"),
            F.max("person_id").alias("last_holder"),
            F.max("complete_id").alias("holder_id"),
        )
        .filter(F.col("holder") == F.col("last_holder"))
    )
    matches = (
        record_keys.join(unique_candidates, "key")
        .filter(F.coalesce(F.col("complete_id") == F.col("holder_id"), F.lit(True)))
        .groupBy("record_id")
        .agg(F.min(F.struct("rank", "holder")).alias("match"))
    )
    rule = F.get(F.lit(list(record_rules)), F.col("match.rank"))
    return (
        records.join(matches, "record_id", "left")
        .withColumn("person_id", F.coalesce("match.holder", "person_id"))
        .withColumn("matched_by", F.coalesce(rule, "matched_by"))
        .drop("match")
    )


def _build_match_keys(records: DataFrame, rules: MatchKeys, id_col: str) -> DataFrame:
    """Return ``id_col`` with a ``rank`` and match ``key`` per rule, skipping any with a null input."""
    key_exprs = (
        F.concat(
            F.lit(rule),
            *(part for column in columns for part in (F.lit("\x1f"), column))
        )
        for rule, columns in rules.items()
    )
    ranked_keys = F.posexplode(F.array(*key_exprs)).alias("rank", "key")
    match_keys = records.select(id_col, "complete_id", ranked_keys)
    return match_keys.filter(F.col("key").isNotNull())
