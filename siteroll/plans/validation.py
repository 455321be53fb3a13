"""Detect plan definition errors that would silently produce incomplete or empty reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry


def validate_plans(registry: Registry) -> DataFrame:
    """Return one row per plan, ``problem`` and invalid ``entry`` (null for plan-level problems)."""
    listed_count = F.col("listed")
    lookup_count = F.col("known")
    cities = _count_list_entries(
        registry.plans, "cidades", registry.table("municipios").select("descricao")
    )
    activities = _count_list_entries(
        registry.plans, "cnaes", registry.table("cnaes").select("id")
    )
    site_counts = (
        plan_sites(registry).groupBy("nome_plano").agg(F.count("*").alias("sites"))
    )
    plans_with_counts = registry.plans.join(
        site_counts, "nome_plano", "left"
    ).withColumn("entry", F.lit(None).cast("string"))
    return (
        _explode_failed_checks(
            plans_with_counts,
            no_cities=_is_empty("cidades"),
            no_activities=_is_empty("cnaes"),
            null_entry=F.exists("cidades", F.isnull) | F.exists("cnaes", F.isnull),
            no_sites=F.col("sites").isNull(),
        )
        .union(
            _explode_failed_checks(
                cities,
                unknown_city=lookup_count.isNull(),
                ambiguous_city=lookup_count > 1,
                repeated_city=listed_count > 1,
            )
        )
        .union(
            _explode_failed_checks(
                activities,
                unknown_activity=lookup_count.isNull(),
                repeated_activity=listed_count > 1,
            )
        )
    )


def plan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors in the plan definitions. Valid plans produce no rows."""
    return validate_plans(Registry.from_parquet(spark, data_dir))


def _count_list_entries(
    plans: DataFrame, column: str, lookup_df: DataFrame
) -> DataFrame:
    """Count each array entry's occurrences in the plan (``listed``) and the lookup (``known``)."""
    lookup_counts = (
        lookup_df.toDF("entry").groupBy("entry").agg(F.count("*").alias("known"))
    )
    return (
        plans.select("nome_plano", F.explode(column).alias("entry"))
        .dropna(subset="entry")
        .groupBy("nome_plano", "entry")
        .agg(F.count("*").alias("listed"))
        .join(lookup_counts, "entry", "left")
    )


def _is_empty(column: str) -> Column:
    return F.coalesce(F.array_size(column), F.lit(0)) == 0


def _explode_failed_checks(df: DataFrame, **conditions: Column) -> DataFrame:
    failures = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    return df.select("nome_plano", F.explode(failures).alias("problem"), "entry")
