"""Estimate a site's headcount from registry features."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.bands import mei_guess
from siteroll.functions.sites import division, is_active, is_head_office, opening_date
from siteroll.models import training
from siteroll.models.training import (
    TEST,
    TRAIN,
    categorical_feature,
    filter_labelled,
    log_capital,
)
from siteroll.operators.enrich import companies_with_tax_regime
from siteroll.operators.headcount import with_headcount
from siteroll.operators.joins import broadcast_if_small
from siteroll.period import DEFAULT_EXTRACT_DATE
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir

# Few enough features for least squares to be solved exactly, in a single pass over the data.
FEATURE_COUNT = 1024
# Upper bound on log-scale predictions, equivalent to roughly ten million employees.
_LOG_CEILING = 16.0


def estimate_headcounts(
    registry: Registry, output_dir: str, extract_date: date
) -> DataFrame:
    """Return each site's ``observed`` and ``predicted`` headcount, by log-scale ridge regression."""
    size_class = F.upper("porte")
    age_years = F.greatest(
        F.datediff(F.lit(extract_date), opening_date()) / 365, F.lit(0.0)
    )
    features = {
        "size": categorical_feature(size_class, mei_guess(F.col("razao_social"))),
        "capital": F.coalesce(log_capital(), F.lit(0.0)),
        "size_and_capital": categorical_feature(size_class, F.floor(log_capital())),
        "activity": categorical_feature(division()),
        "legal_form": categorical_feature("natureza_juridica"),
        "standing": categorical_feature(is_active(), is_head_office()),
        "tax_regime": categorical_feature(
            "opcao_simples", "opcao_mei", F.col("data_opcao_mei").isNull()
        ),
        "age": F.log1p(age_years),
    }
    examples = (
        registry.sites.join(companies_with_tax_regime(registry), "cnpj_basico", "left")
        .transform(with_headcount, registry.filings)
        .withColumn("observed", F.when(F.col("headcount") >= 0, F.col("headcount")))
        .select(
            "cnpj",
            training.split(),
            "observed",
            F.log1p("observed").alias("label"),
            size_class.alias("size_class"),
            *training.feature_columns(features),
        )
    )
    stages = [
        training.build_feature_hasher(features, FEATURE_COUNT),
        LinearRegression(solver="normal", regParam=0.02),
    ]
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(_LOG_CEILING)
    )
    output_cols = [
        "cnpj",
        "split",
        "observed",
        F.expm1(clipped_prediction).alias("predicted"),
    ]
    scores = training.train_and_score(
        examples,
        stages,
        [*output_cols, "label", "size_class"],
        _test_errors,
        output_dir,
    )
    return scores.drop("label", "size_class")


def headcount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_date: date = DEFAULT_EXTRACT_DATE,
) -> DataFrame:
    """Predict each site's headcount, for use instead of its size class when none is filed."""
    output_dir = resolve_output_dir(spark, "headcount-model", output_dir)
    return estimate_headcounts(
        Registry.from_parquet(spark, data_dir), output_dir, extract_date
    )


def _test_errors(scores: DataFrame) -> dict:
    """Compute the log-scale test RMSE of the model and a size-class mean baseline."""

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("label")) ** 2))

    train_scores = filter_labelled(scores, TRAIN)
    class_means = train_scores.groupBy("size_class").agg(
        F.avg("label").alias("class_mean")
    )
    overall_mean = train_scores.agg(F.avg("label")).scalar()
    return (
        filter_labelled(scores, TEST)
        .join(broadcast_if_small(class_means), "size_class", "left")
        .withColumn("baseline", F.coalesce("class_mean", overall_mean))
        .agg(
            F.count("*").alias("test_rows"),
            rmse(F.log1p("predicted")).alias("log_rmse"),
            rmse(F.col("baseline")).alias("baseline_log_rmse"),
        )
        .first()
        .asDict()
    )
