"""Find sites that should belong to a plan but are excluded by exact string matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.identifiers import ACTIVITY_LENGTH, restore_zeros
from siteroll.functions.text import normalize_for_matching, strip_accents
from siteroll.operators.joins import broadcast_if_small
from siteroll.plans.segments import PlanIndex
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize


def find_near_misses(registry: Registry) -> DataFrame:
    """Return one row per plan and site that match only after normalization.

    ``causes`` lists the mismatches that apply. ``state``: the site's state differs from the plan's,
    but the most common state for its city matches. ``city``: the plan's spelling differs in case,
    accents or surrounding spaces. ``activity``: either code is padded or missing leading zeros.
    """
    exact_index = PlanIndex.of(registry)
    normalized_index = PlanIndex.of(_with_normalized_plans(registry))
    normalized_sites = registry.sites.join(
        _most_common_state_by_city(registry.sites), "cod_municipio", "left"
    ).select(
        "cnpj",
        "cod_municipio",
        F.col("uf").alias("own_state"),
        F.col("cnae_fiscal").alias("own_activity"),
        F.explode(F.array_distinct(F.array("uf", "usual_state"))).alias("uf"),
        _normalize_activity_code(F.col("cnae_fiscal")).alias("cnae_fiscal"),
    )
    cities = exact_index.cities.selectExpr(
        "nome_plano", "cod_municipio", "true AS has_city"
    )
    activities = exact_index.activities.selectExpr(
        "nome_plano", "cnae_fiscal", "true AS has_activity"
    )
    causes = F.concat_ws(
        ",",
        F.when(~F.col("has_state"), "state"),
        F.when(F.col("has_city").isNull(), "city"),
        F.when(F.col("has_activity").isNull(), "activity"),
    )
    return (
        normalized_index.assign(normalized_sites)
        .withColumn("has_state", F.col("own_state").eqNullSafe(F.col("uf")))
        .withColumns({"uf": F.col("own_state"), "cnae_fiscal": F.col("own_activity")})
        .join(cities, ["nome_plano", "cod_municipio"], "left")
        .join(activities, ["nome_plano", "cnae_fiscal"], "left")
        .select(
            "nome_plano",
            "cnpj",
            "uf",
            "cod_municipio",
            "cnae_fiscal",
            causes.alias("causes"),
        )
        .filter(F.col("causes") != "")
    )


def plan_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites excluded from a plan by a wrong state, misspelt city or missing leading zeros."""
    return find_near_misses(Registry.from_parquet(spark, data_dir))


def _normalize_name(name: Column) -> Column:
    return strip_accents(normalize_for_matching(name))


def _normalize_activity_code(code: Column) -> Column:
    return restore_zeros(F.trim(code), ACTIVITY_LENGTH)


def _with_normalized_plans(registry: Registry) -> Registry:
    normalized_cols = {
        "cidades": F.transform("cidades", _normalize_name),
        "cnaes": F.transform("cnaes", _normalize_activity_code),
    }
    cities = registry.table("municipios").withColumn(
        "descricao", _normalize_name(F.col("descricao"))
    )
    return registry.with_tables(
        planos=registry.plans.withColumns(normalized_cols), municipios=cities
    )


def _most_common_state_by_city(sites: DataFrame) -> DataFrame:
    """Return the most common state among each city's sites, breaking ties alphabetically."""
    states = (
        sites.dropna(subset="uf")
        .groupBy("cod_municipio", "uf")
        .count()
        .groupBy("cod_municipio")
        .agg(F.min_by("uf", F.struct(-F.col("count"), "uf")).alias("usual_state"))
    )
    return broadcast_if_small(materialize(states, "usual-states"))
