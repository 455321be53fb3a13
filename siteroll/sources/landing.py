"""Ingest a registry delivery from files or a database, using the schemas the reports expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.functions.sites import opening_date
from siteroll.period import RunMonth
from siteroll.sources.registry import Registry
from siteroll.storage.tables import StoredTable


def land_delivery(
    source: Registry, output_dir: str, tables: Sequence[str] = ("estabelecimentos",)
) -> Registry:
    """Write all declared columns of ``tables`` and return a registry backed by the landed copies.

    ``Registry.from_typed_parquet`` and ``Database.registry`` convert timestamps and numbers to the
    declared string types. All tables are opened first, so a missing column fails before any write.
    """
    source_dfs = {name: source.table(name) for name in tables}
    targets = {
        name: StoredTable(source.spark, f"{output_dir}/tables/{name}")
        for name in tables
    }
    for name, df in source_dfs.items():
        targets[name].replace(df)
    return source.with_tables(**{name: table.read() for name, table in targets.items()})


def check_landed_sites(sites: DataFrame, month: RunMonth) -> DataFrame:
    """Select the columns sensitive to type conversion and flag sites that are new in ``month``."""
    is_new = F.coalesce(opening_date().between(*month.opening_window), F.lit(False))
    columns = ["cnpj", "data_inicio_ativ", "motivo_situacao", "cep", "data_situacao"]
    return sites.select(*columns, is_new.alias("is_new"))
