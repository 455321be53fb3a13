"""Shared utilities for supervised models: train/test split, persistence and evaluation metrics."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import whole_amount
from siteroll.storage.files import Folder
from siteroll.storage.scratch import materialize, scratch_tables

TRAIN = "train"
TEST = "test"


def split() -> Column:
    """Hold out 20% of companies with all their sites, so no chain leaks between train and test."""
    return (
        F.when(F.col("cnpj_basico").rlike(r"[01]\z"), TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def filter_labelled(examples: DataFrame, split_name: str) -> DataFrame:
    """Return the examples in the given split that have a non-null ``label``."""
    return examples.filter((F.col("split") == split_name) & F.col("label").isNotNull())


def categorical_feature(*values: Column | str) -> Column:
    """Build a categorical feature from one or more columns, treating null as its own category."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.concat_ws(
        "|", *(F.coalesce(column.cast("string"), F.lit("?")) for column in columns)
    )


def log_capital() -> Column:
    """Return log10(1 + share capital), or null if the capital is missing or invalid."""
    return F.log10(whole_amount(F.col("capital_social")) + 1.0)


def feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Alias each feature expression with its name."""
    return [expr.alias(name) for name, expr in features.items()]


def build_feature_hasher(
    features: Mapping[str, Column], num_features: int
) -> FeatureHasher:
    """Build a feature hasher, which needs no fit, bounds model size and handles unseen values."""
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )


def build_logistic_regression(regularization: float) -> LogisticRegression:
    """Build a binary classifier weighted by the ``count`` column from ``train_and_score``."""
    return LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=regularization,
        maxIter=30,
        tol=1e-4,
    )


def create_training_folder(spark: SparkSession, output_dir: str) -> Folder:
    """Return a unique folder for a training run's model and metrics."""
    return Folder(spark, f"{output_dir}/training-{uuid4().hex[:12]}")


def train_and_score(
    examples: DataFrame,
    stages: Sequence[Estimator | Transformer],
    output_cols: Sequence[Column | str],
    evaluate: Callable[[DataFrame], Mapping[str, float | None]],
    output_dir: str,
    count_by: Iterable[str] = (),
) -> DataFrame:
    """Fit on the labelled training examples, save the model, then reload it to score all examples.

    Returns ``output_cols`` for every example. Each call creates a new folder under ``output_dir``
    containing the ``model`` and ``measures.json``, which holds the metrics from ``evaluate``.

    If ``count_by`` is set, training examples are grouped by label and those columns, with ``count``
    as the sample weight. Iterative solvers then scan a table that barely grows with the input.
    """
    spark = examples.sparkSession
    run_folder = create_training_folder(spark, output_dir)
    with scratch_tables(spark, "examples") as checkpoint:
        examples = checkpoint(examples)
        train_examples = filter_labelled(examples, TRAIN)
        if count_by:
            train_examples = checkpoint(
                train_examples.groupBy("label", *count_by).count()
            )
        if train_examples.isEmpty():
            raise ValueError("there are no labelled training rows to learn from")
        Pipeline(stages=list(stages)).fit(train_examples).save(
            f"{run_folder.uri}/model"
        )
        model = PipelineModel.load(f"{run_folder.uri}/model")
        scores = materialize(model.transform(examples).select(*output_cols), "scores")
    run_folder.add_text("measures.json", json.dumps(evaluate(scores), indent=2))
    return scores
