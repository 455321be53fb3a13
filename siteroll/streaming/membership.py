"""Streaming job that tracks plan membership as registry deliveries add and update sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.plans.segments import MATCH_COLUMNS, PlanIndex
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import scratch_tables
from siteroll.streaming.job import StreamJob

_PLAN_SITE_KEY = ["nome_plano", "cnpj"]


class PlanMembership(StreamJob):
    """Maintains each plan's sites, with their entry and withdrawal dates.

    The stream has the site columns plus ``delivery_date``. A site enters a plan with its first
    matching record, and is withdrawn while its latest record doesn't match. Records are ordered by
    delivery date rather than arrival, so the state store holds a few columns of each site's
    records. A batch appends revisions only for its own sites; compaction removes older revisions.
    """

    output_mode = "update"

    def __init__(self, registry: Registry, output_dir: str):
        super().__init__(registry.spark, output_dir)
        self._index = PlanIndex.of(registry)
        self._members = self.table("plan_members")

    def prepare(self, stream: DataFrame) -> DataFrame:
        record = F.struct("delivery_date", "situacao", *MATCH_COLUMNS)
        return stream.groupBy("cnpj").agg(F.collect_set(record).alias("records"))

    def store(self, batch: DataFrame, tag: str) -> None:
        with scratch_tables(self.spark, "membership") as materialize:
            records = materialize(batch).select(
                "cnpj",
                F.size("records").alias("revision"),
                F.array_max("records").alias("latest"),
                F.explode("records").alias("record"),
            )
            latest_matches_plan = F.bool_or(F.col("record") == F.col("latest"))
            members = (
                self._index.assign(records.select("*", "record.*"))
                .groupBy(*_PLAN_SITE_KEY, "revision", "latest")
                .agg(
                    F.min("delivery_date").alias("entered_on"),
                    F.when(~latest_matches_plan, F.col("latest.delivery_date")).alias(
                        "withdrawn_on"
                    ),
                    F.col("latest.situacao").alias("situacao"),
                    F.col("latest.delivery_date").alias("last_delivery"),
                )
            )
            self._members.append(
                members.drop("latest"), tag, merge=_get_latest_revisions
            )

    def result(self) -> DataFrame:
        return _get_latest_revisions(self._members.read()).drop("revision")


def _get_latest_revisions(members: DataFrame) -> DataFrame:
    latest_revision = F.max_by(
        F.struct(*members.drop(*_PLAN_SITE_KEY).columns), "revision"
    )
    return (
        members.groupBy(*_PLAN_SITE_KEY)
        .agg(latest_revision.alias("newest"))
        .select(*_PLAN_SITE_KEY, "newest.*")
    )
