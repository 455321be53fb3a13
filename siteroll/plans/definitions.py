"""Load user-defined plans from Python mappings or a JSON file."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siteroll.schemas import SCHEMAS


def create_plans_df(spark: SparkSession, definitions: Iterable[Mapping]) -> DataFrame:
    """Build the plans table from mappings with ``nome_plano``, ``uf``, ``cidades`` and ``cnaes``.

    A single city or activity is accepted in place of a list. Codes must be strings, because numeric
    codes lose their leading zeros and would silently match nothing.
    """
    rows = [
        (
            _require_string(plan, "nome_plano"),
            _texts(plan, "cidades"),
            _texts(plan, "cnaes"),
            _require_string(plan, "uf"),
        )
        for plan in definitions
    ]
    name_counts = Counter(name for name, *_ in rows)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"plan names must be unique: {', '.join(duplicates)}")
    return spark.createDataFrame(rows, SCHEMAS["planos"])


def read_plans(spark: SparkSession, path: str) -> DataFrame:
    """Read the plans table from a local JSON file containing a list of plan objects."""
    return create_plans_df(spark, json.loads(Path(path).read_text(encoding="utf-8")))


def get_plan_names(plans: DataFrame) -> list[str]:
    """Collect plan names to the driver. They are configuration and don't grow with the registry."""
    return [plan.nome_plano for plan in plans.select("nome_plano").collect()]


def _require_string(plan: Mapping, key: str) -> str:
    value = plan.get(key)
    if not isinstance(value, str) or not value:
        raise ValueError(
            f"plan {plan.get('nome_plano')!r} needs {key} as text, not {value!r}"
        )
    return value


def _texts(plan: Mapping, key: str) -> list[str]:
    value = plan.get(key)
    values = list(value) if isinstance(value, list | tuple | set) else [value]
    if not all(isinstance(entry, str) for entry in values):
        raise ValueError(
            f"plan {plan.get('nome_plano')!r} needs {key} as text, not {value!r}"
        )
    return values
