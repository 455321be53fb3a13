"""Streaming job that aggregates employer filings into per-plan headcounts."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry
from siteroll.storage.lookup import BucketedLookup
from siteroll.storage.scratch import scratch_tables
from siteroll.streaming.job import StreamJob


class PlanHeadcounts(StreamJob):
    """Maintains each plan's employee total, counting only the earliest filing for each site.

    The earliest filing may arrive out of order, and the previous one must then be retracted from
    every aggregate, including the maximum. To detect this, the state store holds each site's
    filings with their batch timestamps. Changes are logged to ``leading_filings`` and applied to
    the site counts per plan and headcount in ``site_sizes``, from which the totals are derived.
    """

    output_mode = "update"

    def __init__(self, registry: Registry, output_dir: str):
        super().__init__(registry.spark, output_dir)
        self._members = BucketedLookup(
            plan_sites(registry).select("nome_plano", "cnpj"), "cnpj"
        )
        self._leaders = self.table("leading_filings")
        self._sizes = self.table("site_sizes")
        self._totals = self.table("plan_headcounts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        filings = stream.select("cnpj", "source_pos", "qtd_vinculos_ativos").dropna()
        filings = filings.mapInPandas(_keep_first_per_site, filings.schema)
        # In a streaming query this is when the batch was first planned, so it is stable on replay.
        batch_timestamp = F.unix_micros(F.current_timestamp())
        record = F.struct("source_pos", "batch", "qtd_vinculos_ativos")
        earliest = F.array_min("records")
        previous_earliest = F.array_min(
            F.filter("records", lambda filing: filing.batch != batch_timestamp)
        )
        return (
            filings.withColumn("batch", batch_timestamp)
            .groupBy("cnpj")
            .agg(F.collect_list(record).alias("records"))
            .where(~earliest.eqNullSafe(previous_earliest))
            .select(
                "cnpj",
                earliest.source_pos.alias("source_pos"),
                earliest.qtd_vinculos_ativos.alias("qtd_vinculos_ativos"),
                previous_earliest.qtd_vinculos_ativos.alias("replaced"),
            )
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        with scratch_tables(self.spark, "headcounts") as materialize:
            earliest_filings = materialize(batch)
            changes = materialize(
                earliest_filings.join(self._members.rows_for(earliest_filings), "cnpj")
            )
            self._sizes.replace(self._sizes_after(changes), tag)
            self._leaders.append(changes.drop("nome_plano", "replaced").distinct(), tag)
        site_counts = self._sizes.read()
        totals = site_counts.groupBy("nome_plano").agg(
            F.sum("sites").alias("reporting_sites"),
            F.sum(F.col("sites") * F.col("headcount")).alias("employees"),
            F.max("headcount").alias("largest_site"),
        )
        self._totals.replace(totals, tag)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _sizes_after(self, changes: DataFrame) -> DataFrame:
        site_counts = changes.selectExpr(
            "nome_plano",
            "stack(2, qtd_vinculos_ativos, 1L, replaced, -1L) AS (headcount, sites)",
        ).dropna(subset="headcount")
        if self._sizes.exists():
            site_counts = site_counts.unionByName(self._sizes.read())
        return (
            site_counts.groupBy("nome_plano", "headcount")
            .agg(F.sum("sites").alias("sites"))
            .where(F.col("sites") > 0)
        )


def _keep_first_per_site(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch before the shuffle, since a placeholder ID can cause heavy skew."""
    for filings in batches:
        yield filings.sort_values("source_pos").drop_duplicates("cnpj")
