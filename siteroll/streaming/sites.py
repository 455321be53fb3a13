"""Streaming jobs that process establishment records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.functions.dates import opening_window, run_months
from siteroll.functions.sites import is_active, opening_date
from siteroll.history.snapshots import active_listings
from siteroll.operators.bands import with_capital_band, with_employee_band
from siteroll.period import RunMonth
from siteroll.plans.segments import PlanIndex
from siteroll.sources.registry import Registry
from siteroll.storage.lookup import BucketedLookup
from siteroll.storage.scratch import scratch_tables
from siteroll.streaming.job import StreamJob

_PLAN_SITE_KEY = ["nome_plano", "cnpj"]


class PlanRouting(StreamJob):
    """Appends each incoming site to its matching plans, enriched with company name and bands."""

    def __init__(self, registry: Registry, output_dir: str):
        super().__init__(registry.spark, output_dir)
        self._index = PlanIndex.of(registry)
        company_columns = ["cnpj_basico", "razao_social", "capital_social", "porte"]
        self._companies = BucketedLookup(
            registry.companies.select(*company_columns), "cnpj_basico"
        )
        self._routed = self.table("routed_sites")

    def prepare(self, stream: DataFrame) -> DataFrame:
        members = self._index.assign(stream)
        return members.select(
            *_PLAN_SITE_KEY, "cnpj_basico", is_active().alias("active")
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        with scratch_tables(self.spark, "routing") as materialize:
            sites = materialize(batch)
            # A plain stream-static join would scan and shuffle all companies for every batch.
            routed = (
                sites.join(self._companies.rows_for(sites), "cnpj_basico", "left")
                .transform(with_employee_band)
                .transform(with_capital_band)
            )
            output_columns = [
                "active",
                "razao_social",
                "empregados_porte_BI",
                "faixa_capital_social",
            ]
            self._routed.append(routed.select(*_PLAN_SITE_KEY, *output_columns), tag)

    def result(self) -> DataFrame:
        return self._routed.read()


class OpeningCounts(StreamJob):
    """Counts site openings, and how many are still active, per plan and reporting window.

    The streaming state has one row per plan and month, so it stays small without a watermark.
    """

    output_mode = "complete"
    state_partitions = 4

    def __init__(self, registry: Registry, output_dir: str):
        super().__init__(registry.spark, output_dir)
        self._index = PlanIndex.of(registry)
        self._counts = self.table("opening_counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        start, end = opening_window(F.col("run_month"))
        return (
            self._index.assign(stream)
            .withColumn("opened", opening_date())
            .withColumn("run_month", F.explode(run_months(F.col("opened"))))
            .filter(F.col("run_month").isNotNull())
            .groupBy("nome_plano", start.alias("window_start"), end.alias("window_end"))
            .agg(
                F.count("*").alias("openings"),
                F.count_if(is_active()).alias("still_active"),
            )
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        # No tag: consuming the batch updates the state, so even a replay must not be skipped.
        self._counts.replace(batch)

    def result(self) -> DataFrame:
        return self._counts.read()


class InactiveAlerts(StreamJob):
    """Emits one alert per plan when a site that was active in a snapshot arrives as inactive.

    Alerts are deduplicated, so a redelivered site doesn't trigger another.
    """

    def __init__(self, registry: Registry, output_dir: str, snapshot_month: RunMonth):
        super().__init__(registry.spark, output_dir)
        self._index = PlanIndex.of(registry)
        self._watched = BucketedLookup(
            active_listings(registry.snapshots, snapshot_month), "cnpj"
        )
        self._alerts = self.table("alerts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        inactive = self._index.assign(stream.filter(~is_active()))
        return inactive.select(
            *_PLAN_SITE_KEY, "situacao", "data_situacao"
        ).dropDuplicates(_PLAN_SITE_KEY)

    def store(self, batch: DataFrame, tag: str) -> None:
        with scratch_tables(self.spark, "alerts") as materialize:
            sites = materialize(batch)
            previously_active = self._watched.rows_for(sites)
            self._alerts.append(
                sites.join(previously_active, _PLAN_SITE_KEY, "left_semi"), tag
            )

    def result(self) -> DataFrame:
        return self._alerts.read()
