"""Build denormalized site records for each plan and derive the four reports from them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroll.functions.dates import format_day
from siteroll.functions.sites import is_listed_as_active
from siteroll.operators.bands import with_capital_band, with_employee_band
from siteroll.operators.enrich import describe, describe_companies
from siteroll.operators.headcount import first_headcounts, with_reported_headcount
from siteroll.operators.joins import is_broadcastable
from siteroll.operators.normalize import normalize_companies, normalize_sites
from siteroll.operators.partners import (
    describe_partners,
    plan_companies,
    summarize_partners,
)
from siteroll.period import RunMonth
from siteroll.plans.segments import plan_sites
from siteroll.reports.layouts import BI_COLUMNS, ROSTER_COLUMNS
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import CheckpointFn, materialize

RECORD_COLUMNS = ["nome_plano", *dict.fromkeys(ROSTER_COLUMNS + BI_COLUMNS)]

_PLAN_SITE_KEY = ["nome_plano", "cnpj"]
_INPUT_TABLES = (
    "plans sites companies tax_regimes partners filings cities activities reasons codes"
)


def build_site_records(
    registry: Registry,
    only: Column | None = None,
    among: DataFrame | None = None,
    true_partner_count: bool = False,
    save: CheckpointFn | None = None,
) -> DataFrame:
    """Return one row per plan and site, regardless of status, with all report columns.

    Selected sites are first projected to their keys, which are joined to headcounts and company
    attributes. If the keys are small enough to broadcast, they filter the four source tables during
    the scan. The wide site rows are then joined to the result once, on a unique key.

    Args:
        only: a filter on the raw site columns. Only matching sites and their companies are
            processed.
        among: an additional filter, given as a table of ``cnpj`` or ``(nome_plano, cnpj)`` keys.
        true_partner_count: set ``qtd_socios`` to the company's actual partner count instead of the
            conventional figure described in ``summarize_partners``.
        save: checkpoint function for the keys. By default they are left on shared storage.
    """
    save = save or partial(materialize, purpose="plan-sites")
    registry.prefetch(_INPUT_TABLES.split())
    plan_sites_df = plan_sites(registry)
    only = F.lit(True) if only is None else only
    keys = save(_flag_selected_keys(plan_sites_df, only, among))
    selected_keys = keys.filter("wanted").drop("wanted")
    can_broadcast = is_broadcastable(selected_keys)

    def prefilter(df: DataFrame, join_key: str) -> DataFrame:
        return (
            df.join(F.broadcast(selected_keys.select(join_key)), join_key, "left_semi")
            if can_broadcast
            else df
        )

    company_tables = (registry.partners, registry.companies, registry.tax_regimes)
    companies = plan_companies(keys, having=F.col("wanted"))
    companies = _build_company_records(
        companies, *(prefilter(df, "cnpj_basico") for df in company_tables), registry
    )
    if true_partner_count:
        companies = companies.withColumn("qtd_socios", F.col("partners"))
    headcounts = first_headcounts(prefilter(registry.filings, "cnpj"))
    attributes = selected_keys.join(
        F.broadcast(headcounts) if can_broadcast else headcounts, "cnpj", "left"
    )
    attributes = attributes.join(companies, ["nome_plano", "cnpj_basico"], "left").drop(
        "cnpj_basico"
    )
    sites = (
        plan_sites_df.filter(only)
        if among is None
        else prefilter(plan_sites_df.filter(only), "cnpj")
    )
    return (
        sites.join(attributes, _PLAN_SITE_KEY)
        .transform(describe, "cnae_fiscal", registry.activities, "cnae")
        .transform(normalize_sites, registry)
        .transform(with_reported_headcount)
        .select(*RECORD_COLUMNS)
    )


def roster_rows(records: DataFrame) -> DataFrame:
    """Select the roster columns for all sites, regardless of status."""
    return records.select("nome_plano", *ROSTER_COLUMNS)


def bi_rows(records: DataFrame) -> DataFrame:
    """Select the dashboard extract columns for active sites."""
    return records.filter(is_listed_as_active()).select("nome_plano", *BI_COLUMNS)


def new_rows(records: DataFrame, month: RunMonth) -> DataFrame:
    """Return roster rows for sites opened in the month's window, with that date as a string."""
    opened_on = F.col("data_inicio_ativ")
    return (
        roster_rows(records)
        .filter(opened_on.between(*month.opening_window))
        .withColumn("data_inicio_ativ", format_day(opened_on))
    )


def newly_inactive_rows(records: DataFrame, previous: DataFrame) -> DataFrame:
    """Return roster rows for inactive sites, one per matching active row in ``previous``.

    ``previous`` must have ``cnpj`` and ``situacao``. If it also has ``nome_plano``, that column is
    part of the join key; otherwise the same statuses apply to all plans.
    """
    previously_active = get_previously_active_sites(previous)
    return roster_rows(
        records.filter(~is_listed_as_active()).join(
            previously_active, previously_active.columns
        )
    )


def get_previously_active_sites(previous: DataFrame) -> DataFrame:
    """Return the ``cnpj`` of each active row, plus ``nome_plano`` if that column exists."""
    key_columns = [name for name in _PLAN_SITE_KEY if name in previous.columns]
    return previous.filter(is_listed_as_active()).select(*key_columns)


def _flag_selected_keys(
    plan_sites_df: DataFrame, only: Column, among: DataFrame | None
) -> DataFrame:
    """Flag selected keys as ``wanted``, keeping all rows since all count toward ``qtd_socios``."""
    keys = plan_sites_df.select(*_PLAN_SITE_KEY, "cnpj_basico", only.alias("wanted"))
    if among is None:
        return keys
    keys = keys.join(
        among.distinct().withColumn("listed", F.lit(True)), among.columns, "left"
    )
    return keys.withColumn("wanted", F.col("wanted") & F.col("listed")).drop("listed")


def _build_company_records(
    plan_companies_df: DataFrame,
    partners: DataFrame,
    companies: DataFrame,
    tax_regimes: DataFrame,
    registry: Registry,
) -> DataFrame:
    return (
        summarize_partners(plan_companies_df, partners)
        .join(companies, "cnpj_basico", "left")
        .join(tax_regimes, "cnpj_basico", "left")
        .transform(describe_companies, registry)
        .transform(describe_partners, registry)
        .transform(normalize_companies)
        .transform(with_capital_band)
        .transform(with_employee_band)
    )
