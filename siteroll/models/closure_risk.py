"""Predict the risk that a site becomes inactive within three years of opening."""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.bands import mei_guess
from siteroll.functions.sites import division, is_active, is_head_office, opening_date
from siteroll.models import training
from siteroll.models.training import (
    TEST,
    categorical_feature,
    filter_labelled,
    log_capital,
)
from siteroll.period import DEFAULT_EXTRACT_DATE
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir

HORIZON_YEARS = 3
FEATURE_COUNT = 4096
# Risk scores are discretized into this many bins to compute the area under the ROC curve.
_RISK_BINS = 1000


def score_closure_risk(
    registry: Registry, output_dir: str, extract_date: date
) -> DataFrame:
    """Score each site's ``risk`` by logistic regression on features that don't leak its status."""
    features = {
        "activity": categorical_feature(division()),
        "size": categorical_feature(F.upper("porte"), mei_guess(F.col("razao_social"))),
        "capital": categorical_feature(F.floor(log_capital() * 2)),
        "legal_form": categorical_feature("natureza_juridica"),
        "is_head_office": categorical_feature(is_head_office()),
        "has_trade_name": categorical_feature(F.col("nome_fantasia").isNotNull()),
    }
    examples = (
        registry.sites.join(registry.companies, "cnpj_basico", "left")
        .withColumn("opened", opening_date())
        .select(
            "cnpj",
            training.split(),
            _early_closure_label(F.col("opened"), extract_date).alias("label"),
            *training.feature_columns(features),
        )
    )
    stages = [
        training.build_feature_hasher(features, FEATURE_COUNT),
        training.build_logistic_regression(0.01),
    ]
    output_cols = [
        "cnpj",
        "split",
        "label",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    ]
    return training.train_and_score(
        examples, stages, output_cols, _area_under_roc, output_dir, count_by=features
    )


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_date: date = DEFAULT_EXTRACT_DATE,
) -> DataFrame:
    """Predict each site's risk of becoming inactive within three years of opening."""
    output_dir = resolve_output_dir(spark, "closure-risk-model", output_dir)
    return score_closure_risk(
        Registry.from_parquet(spark, data_dir), output_dir, extract_date
    )


def _early_closure_label(opened_on: Column, extract_date: date) -> Column:
    """Return a binary label; null if the site is too new or its closing date is missing or invalid."""
    days_open = F.datediff("data_situacao", opened_on)
    closed_early = F.when(is_active(), False).when(
        days_open >= 0, days_open <= HORIZON_YEARS * 365
    )
    has_full_horizon = opened_on <= F.add_months(
        F.lit(extract_date), -12 * HORIZON_YEARS
    )
    return F.when(has_full_horizon, closed_early.cast("int"))


def _area_under_roc(scores: DataFrame) -> dict:
    """Compute test ROC AUC: the probability that a positive (early closure) outranks a negative."""
    histogram = (
        filter_labelled(scores, TEST)
        .groupBy(F.floor(F.col("risk") * _RISK_BINS))
        .agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))
        .collect()
    )
    total_positives = total_negatives = concordant_pairs = 0
    for _, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    total_pairs = total_positives * total_negatives
    return {
        "test_rows": total_positives + total_negatives,
        "area_under_roc": concordant_pairs / total_pairs if total_pairs else None,
        "baseline_area_under_roc": 0.5,
    }
