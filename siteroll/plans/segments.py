"""Assign sites to plans.

A site belongs to a plan when its state, primary activity and city name all match the plan's, using
exact string comparison. All plans are matched in a single scan of the sites.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.joins import aggregate_if_broadcastable
from siteroll.sources.registry import Registry

MATCH_COLUMNS = ("uf", "cod_municipio", "cnae_fiscal")

# Longer IN lists are not selective enough to be worth pushing down to the source.
MAX_PUSHDOWN_VALUES = 200


@dataclass(frozen=True)
class PlanIndex:
    """City and activity lookup tables for matching sites to plans.

    Separate tables avoid the Cartesian product of each plan's city and activity lists.
    ``scan_values`` holds the distinct values across all plans for each low-cardinality match
    column, for use in predicate pushdown.
    """

    cities: DataFrame
    activities: DataFrame
    scan_values: dict[str, list[str]]

    @classmethod
    def of(cls, registry: Registry) -> PlanIndex:
        """Build the index, broadcasting its tables when small enough to avoid shuffling sites."""
        cities = resolve_plan_cities(registry.plans, registry.table("municipios"))
        activities = explode_plan_activities(registry.plans)
        value_lists = aggregate_if_broadcastable(
            cities.unionByName(activities, allowMissingColumns=True),
            *(
                F.slice(F.collect_set(name), 1, MAX_PUSHDOWN_VALUES + 1)
                for name in MATCH_COLUMNS
            ),
        )
        if value_lists is None:
            return cls(cities, activities, {})
        scan_values = {
            column: sorted(values)
            for column, values in zip(MATCH_COLUMNS, value_lists, strict=True)
            if len(values) <= MAX_PUSHDOWN_VALUES
        }
        return cls(F.broadcast(cities), F.broadcast(activities), scan_values)

    def assign(self, sites: DataFrame) -> DataFrame:
        """Return one row per plan and matching site: ``nome_plano``, then the site columns."""
        # Unlike a join, literal filters prune partitions, row groups and database reads.
        for column, values in self.scan_values.items():
            sites = sites.filter(F.col(column).isin(values))
        # Join on activity first to limit fan-out: few plans in a state share an activity, while
        # most share its large cities.
        return (
            sites.join(self.activities, ["uf", "cnae_fiscal"])
            .join(self.cities, ["nome_plano", "cod_municipio"], "left_semi")
            .selectExpr("nome_plano", *sites.columns)
        )


def resolve_plan_cities(plans: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each plan's state and city codes.

    A name matches every city with that name. Unknown names are dropped.
    """
    city_names = plans.select(
        "nome_plano", "uf", F.explode(F.array_distinct("cidades")).alias("descricao")
    )
    return city_names.join(cities, "descricao").select(
        "nome_plano", "uf", F.col("id").alias("cod_municipio")
    )


def explode_plan_activities(plans: DataFrame) -> DataFrame:
    """Return one row per plan and distinct non-null activity code, with the plan's state."""
    codes = plans.selectExpr(
        "nome_plano", "uf", "explode(array_distinct(cnaes)) AS cnae_fiscal"
    )
    return codes.filter("cnae_fiscal IS NOT NULL")


def plan_sites(registry: Registry) -> DataFrame:
    """Return one row per plan and matching site, with all raw site columns."""
    return PlanIndex.of(registry).assign(registry.sites)


def resolve_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of state, city code and activity that each plan selects."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        resolve_plan_cities(registry.plans, registry.table("municipios"))
        .join(explode_plan_activities(registry.plans), ["nome_plano", "uf"])
        .select("nome_plano", "cod_municipio", "cnae_fiscal", "uf")
    )


def select_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's sites, regardless of status. A site may belong to several plans."""
    return plan_sites(Registry.from_parquet(spark, data_dir)).select(
        "nome_plano", "cnpj", "cnpj_basico", *MATCH_COLUMNS, "situacao"
    )
