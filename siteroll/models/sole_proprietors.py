"""Classify current sole proprietors (MEI), using the official flag as the label.

The legal-name heuristic used in reports can't distinguish current from former sole proprietors.
This model does so using the name format, legal form, capital and whether any site is still active.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.bands import MEI_PATTERN, mei_guess
from siteroll.functions.sites import is_active, opening_date
from siteroll.functions.text import YES
from siteroll.models import training
from siteroll.models.training import (
    TEST,
    categorical_feature,
    filter_labelled,
    log_capital,
)
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir

FEATURE_COUNT = 4096


def score_sole_proprietors(registry: Registry, output_dir: str) -> DataFrame:
    """Score each company's ``probability`` of being enrolled as a sole proprietor."""
    legal_name = F.col("razao_social")
    mei_flag = F.col("opcao_mei")
    name_format = (
        F.when(legal_name.rlike(r"\A\d{2}\.\d{3}\.\d{3}"), "company id first")
        .when(legal_name.rlike(r"\d{11}"), "personal id")
        .when(legal_name.rlike(MEI_PATTERN), "other digits")
        .when(legal_name.rlike(r"(?i)\b(?:LTDA|EIRELI|S[./]?A)\b"), "corporate")
        .otherwise("plain")
    )
    features = {
        "name_and_status": categorical_feature("name_form", "has_active_site"),
        "form_and_status": categorical_feature("natureza_juridica", "has_active_site"),
        "sites": categorical_feature("has_active_site", "has_branches"),
        "size": categorical_feature(F.upper("porte")),
        "capital": categorical_feature(F.floor(log_capital() * 2)),
        "founded": categorical_feature("first_year"),
    }
    site_aggregates = registry.sites.groupBy("cnpj_basico").agg(
        F.max(is_active()).alias("has_active_site"),
        (F.count("*") > 1).alias("has_branches"),
        F.min(F.year(opening_date())).alias("first_year"),
    )
    examples = (
        registry.companies.join(site_aggregates, "cnpj_basico", "left")
        .join(registry.tax_regimes, "cnpj_basico", "left")
        .withColumn("name_form", name_format)
        .select(
            "cnpj_basico",
            training.split(),
            F.when(mei_flag == "S", 1).when(mei_flag == "N", 0).alias("label"),
            (mei_guess(legal_name) == YES).cast("int").alias("guessed"),
            *training.feature_columns(features),
        )
    )
    stages = [
        training.build_feature_hasher(features, FEATURE_COUNT),
        training.build_logistic_regression(0.002),
    ]
    probability = vector_to_array(F.col("probability"))[1]
    output_cols = [
        "cnpj_basico",
        "split",
        "label",
        probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("predicted"),
        "guessed",
    ]
    scores = training.train_and_score(
        examples, stages, output_cols, _f1_scores, output_dir, count_by=features
    )
    return scores.drop("guessed")


def mei_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict current sole-proprietor status, including for companies with no official flag."""
    output_dir = resolve_output_dir(spark, "mei-model", output_dir)
    return score_sole_proprietors(Registry.from_parquet(spark, data_dir), output_dir)


def _f1_scores(scores: DataFrame) -> dict:
    """Compute the test F1 scores of the model and the legal-name heuristic baseline."""

    def f1(prediction_col: str) -> Column:
        true_positives = F.sum(F.col(prediction_col) * F.col("label"))
        return F.try_divide(true_positives * 2, F.sum(prediction_col) + F.sum("label"))

    metrics = filter_labelled(scores, TEST).agg(
        F.count("*").alias("test_rows"),
        f1("predicted").alias("f1"),
        f1("guessed").alias("baseline_f1"),
    )
    return metrics.first().asDict()
