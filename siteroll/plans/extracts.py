"""Per-plan registry extracts, for generating a plan's reports without the full registry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.joins import build_key_filter, salted_join
from siteroll.plans.segments import plan_sites
from siteroll.schemas import validate_schema
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir, scratch_tables
from siteroll.storage.tables import StoredTable

# Maps each extracted table to the join key that links its rows to a site.
RECORD_ID_COLUMNS = {
    "estabelecimentos": "cnpj",
    "empresas": "cnpj_basico",
    "simples": "cnpj_basico",
    "socios": "cnpj_basico",
    "rais": "cnpj",
}


def write_extracts(registry: Registry, output_dir: str) -> None:
    """Write the raw source rows for each plan's sites to five tables, tagged with ``nome_plano``.

    Source duplicates are preserved, but a row linked to several of a plan's sites is not repeated.
    Files are sorted by plan to enable data skipping when reading a single plan.
    """
    spark = registry.spark
    with scratch_tables(spark, "extracts") as save:
        extracts = {"estabelecimentos": save(plan_sites(registry))}
        for key in ("cnpj", "cnpj_basico"):
            plan_keys = save(
                extracts["estabelecimentos"].select("nome_plano", key).distinct()
            )
            key_filter = build_key_filter(plan_keys.select(key))
            for name in {
                name for name in RECORD_ID_COLUMNS if RECORD_ID_COLUMNS[name] == key
            } - extracts.keys():
                source_df = registry.table(name)
                df = salted_join(plan_keys, key_filter(source_df), [key])
                extracts[name] = df.select("nome_plano", *source_df.columns)
        for name, df in extracts.items():
            clustered_df = df.hint("rebalance", "nome_plano").sortWithinPartitions(
                "nome_plano"
            )
            _get_extract_table(spark, output_dir, name).replace(clustered_df)


def load_extracted_registry(
    lookups: Registry, output_dir: str, plan_name: str
) -> Registry:
    """Load one plan's extract as a registry, with its definition and code lists from ``lookups``."""
    plan_filter = F.col("nome_plano") == plan_name
    tables = {
        name: _get_extract_table(lookups.spark, output_dir, name)
        .read()
        .filter(plan_filter)
        .drop("nome_plano")
        for name in RECORD_ID_COLUMNS
    }
    return lookups.with_tables(planos=lookups.plans.filter(plan_filter), **tables)


def count_extract_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``row_count`` per plan, table and record ID in the stored extracts."""
    extract_dfs = (
        _get_extract_table(spark, output_dir, name)
        .read()
        .select(
            "nome_plano", F.lit(name).alias("table_name"), F.col(key).alias("record_id")
        )
        for name, key in RECORD_ID_COLUMNS.items()
    )
    combined_df = reduce(DataFrame.union, extract_dfs)
    return combined_df.groupBy(*combined_df.columns).agg(
        F.count("*").alias("row_count")
    )


def plan_registry_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plans: DataFrame | None = None,
) -> DataFrame:
    """Extract the raw registry rows for each plan and return the written row counts."""
    # Extracts retain all source columns, including those no job in this project reads.
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in RECORD_ID_COLUMNS
    }
    for name, df in tables.items():
        validate_schema(name, df)
    if plans is not None:
        tables["planos"] = plans
    output_dir = resolve_output_dir(spark, "extracts", output_dir)
    registry = Registry.from_parquet(spark, data_dir, check=True)
    write_extracts(registry.with_tables(**tables), output_dir)
    return count_extract_rows(spark, output_dir)


def _get_extract_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/tables/extract_{name}")
