"""Source-independent access to one registry delivery and its auxiliary tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.joins import broadcast_if_small
from siteroll.schemas import (
    PREVIOUS_TABLES,
    SCHEMAS,
    validate_schema,
    conform_to_schema,
)


class Registry:
    """The input tables, loaded lazily by calling ``load`` with a table name on first access.

    Lookup tables are size-checked on first use and marked for broadcast if they are small enough.
    """

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, check: bool = False
    ) -> Registry:
        """Read each table from ``<data_dir>/<name>.parquet`` with its declared schema.

        With ``check``, loading a table fails on missing or mistyped columns, which is required for
        jobs that overwrite stored results. Otherwise, a missing column is read as nulls.
        """

        def load(name: str) -> DataFrame:
            path = f"{data_dir}/{name}.parquet"
            if check:
                validate_schema(name, spark.read.parquet(path))
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(spark, load)

    @classmethod
    def from_typed_parquet(cls, spark: SparkSession, data_dir: str) -> Registry:
        """Like ``from_parquet`` with ``check``, but convert columns to their declared types."""

        def load(name: str) -> DataFrame:
            return conform_to_schema(
                name, spark.read.parquet(f"{data_dir}/{name}.parquet")
            )

        return cls(spark, load)

    def earlier_delivery(self) -> Registry:
        """Return a registry with the previous delivery's sites, companies and partners."""
        return Registry(
            self.spark, lambda name: self.table(PREVIOUS_TABLES.get(name, name))
        )

    def with_tables(self, **tables: DataFrame) -> Registry:
        """Return a registry with the named tables overridden, e.g. ``planos=...``."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise KeyError(f"no such tables: {', '.join(sorted(unknown))}")
        return Registry(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def prefetch(self, properties: Sequence[str]) -> None:
        """Load, validate and size inputs concurrently, as each runs a small, latency-bound job."""
        fetch = inheritable_thread_target(self.spark)(lambda name: getattr(self, name))
        with ThreadPoolExecutor(len(properties)) as pool:
            list(pool.map(fetch, properties))

    @property
    def sites(self) -> DataFrame:
        """One row per establishment."""
        return self.table("estabelecimentos")

    @property
    def companies(self) -> DataFrame:
        """One row per legal entity."""
        return self.table("empresas")

    @property
    def tax_regimes(self) -> DataFrame:
        """Enrolment in the simplified and sole-proprietor regimes, at most one row per company."""
        return self.table("simples")

    @property
    def partners(self) -> DataFrame:
        """Zero or more rows per company; may contain exact duplicates."""
        return self.table("socios")

    @property
    def filings(self) -> DataFrame:
        """Headcount records of the employer report; ``source_pos`` gives their order."""
        return self.table("rais")

    @property
    def snapshots(self) -> DataFrame:
        """Status snapshots from previous rosters, by plan and month."""
        return self.table("situacoes_anteriores")

    @property
    def workbooks(self) -> DataFrame:
        """Archived status workbooks, one row per file."""
        return self.table("planilhas")

    @property
    def plans(self) -> DataFrame:
        """One row per plan."""
        return self.table("planos")

    @cached_property
    def cities(self) -> DataFrame:
        """City names by code."""
        return broadcast_if_small(self.table("municipios"))

    @cached_property
    def activities(self) -> DataFrame:
        """Activity descriptions by code."""
        return broadcast_if_small(self.table("cnaes"))

    @cached_property
    def reasons(self) -> DataFrame:
        """Status reasons by integer code, renamed to ``id`` to match the other lookup tables."""
        return broadcast_if_small(
            self.table("motivos").withColumnRenamed("motivo_situacao", "id")
        )

    def code_list(self, name: str) -> DataFrame:
        """Return the lookup table for legal forms, roles or countries."""
        return self.codes.filter(F.col("tabela") == name).select("id", "descricao")

    @cached_property
    def codes(self) -> DataFrame:
        """All three code lists, with ``tabela`` as the discriminator column."""
        return broadcast_if_small(self.table("codigos"))
