"""Reader for the raw employer report (RAIS): one or more CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import parse_integer
from siteroll.functions.text import null_if_empty
from siteroll.schemas import SchemaError
from siteroll.sources.csv_records import read_csv

REQUIRED_COLUMNS = ("cnpj_raiz", "cnpj", "qtd_vinculos_ativos")


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read the required columns by header name, with a ``source_pos`` that sorts in file order.

    Multiple files are ordered by name and must have the same header. A missing column raises
    immediately; a non-integer headcount raises only when the rows are evaluated.
    """
    # An explicit schema would be applied by position, so read strings and select columns by name.
    records = read_csv(spark, path)
    if missing := [name for name in REQUIRED_COLUMNS if name not in records.columns]:
        raise SchemaError(f"{path} has no column {', '.join(missing)}")
    source_file = F.col("source_pos.file")
    headcount = F.col("qtd_vinculos_ativos")
    error_message = F.format_string(
        "qtd_vinculos_ativos is no integer in %s: '%s'", source_file, headcount
    )
    return records.select(
        "source_pos",
        null_if_empty(F.col("cnpj_raiz")).alias("cnpj_raiz"),
        null_if_empty(F.col("cnpj")).alias("cnpj"),
        F.coalesce(
            parse_integer(headcount, "bigint"), F.raise_error(error_message)
        ).alias("qtd_vinculos_ativos"),
    )


def get_first_filings(filings: DataFrame) -> DataFrame:
    """Return each site's first filing, even if its headcount is <= 0, and its record count."""
    first_filing = F.min_by(F.struct("cnpj_raiz", "qtd_vinculos_ativos"), "source_pos")
    return (
        filings.groupBy("cnpj")
        .agg(first_filing.alias("first"), F.count("*").alias("records"))
        .filter(F.col("cnpj").isNotNull())
        .select("cnpj", "first.*", "records")
    )
