"""Builders for small input tables, where rows specify only the columns relevant to the test."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from siteroll.schemas import SCHEMAS
from siteroll.sources.registry import Registry

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CITIES = [{"id": "1", "descricao": "ALFA"}, {"id": "2", "descricao": "BETA"}]


def site(company: int, branch: int = 1, **columns) -> dict:
    """Build a row for an active site that matches the default ``plan``."""
    return {
        "cnpj": cnpj(company, branch),
        "cnpj_basico": f"{company:08d}",
        "cnpj_ordem": f"{branch:04d}",
        "cnpj_dv": "00",
        "situacao": "ATIVA",
        "uf": "BA",
        "cod_municipio": "1",
        "cnae_fiscal": "0100001",
        **columns,
    }


def cnpj(company: int, branch: int = 1) -> str:
    return f"{company:08d}{branch:04d}00"


def plan(name: str = "007", **columns) -> dict:
    return {
        "nome_plano": name,
        "uf": "BA",
        "cidades": ["ALFA"],
        "cnaes": ["0100001"],
        **columns,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"unknown column in {name}"
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_registry(spark: SparkSession, **tables: list[dict]) -> Registry:
    """Build a registry from the default plan and cities plus ``tables``. Other tables are empty."""
    tables = {"planos": [plan()], "municipios": CITIES, **tables}
    return Registry(spark, lambda name: table(spark, name, tables.get(name, [])))


def write_registry(folder: Path, **tables: list[dict]) -> str:
    """Write the same tables as ``make_registry`` to Parquet files and return the folder path."""
    tables = {"planos": [plan()], "municipios": CITIES, **tables}
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
