"""Naive Bayes classifier that predicts a site's activity from the words in its trade name.

The model is a table with one row per training word, fitted by an aggregation and applied by a join.
This keeps the full vocabulary at any size, without requiring it to fit on a single machine.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import division
from siteroll.functions.text import is_full_match
from siteroll.models import training
from siteroll.models.training import TEST, TRAIN, filter_labelled
from siteroll.sources.registry import Registry
from siteroll.storage.files import Folder
from siteroll.storage.scratch import (
    CheckpointFn,
    materialize,
    resolve_output_dir,
    scratch_tables,
)

# Additive smoothing: the pseudocount added to every word in every division.
SMOOTHING = 0.05


def predict_divisions(
    sites: DataFrame, output_dir: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Predict the activity division, with its probability, for every site with a trade name.

    Names with only out-of-vocabulary words fall back to the most frequent division.
    """
    spark = sites.sparkSession
    run_folder = training.create_training_folder(spark, output_dir)
    model = Folder(spark, f"{run_folder.uri}/model")
    words = F.regexp_extract_all(
        F.upper(F.lower("nome_fantasia")), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    examples = sites.filter(F.col("nome_fantasia").rlike(r"\p{L}")).select(
        "cnpj",
        training.split(),
        F.when(is_full_match(F.col("cnae_fiscal"), "[0-9]{7}"), division()).alias(
            "label"
        ),
        F.sort_array(F.array_distinct(words)).alias("words"),
    )
    with scratch_tables(spark, "examples") as checkpoint:
        examples = checkpoint(examples)
        majority_class = _fit(
            filter_labelled(examples, TRAIN), model, smoothing, checkpoint
        )
        predictions = checkpoint(_classify(examples.select("words").distinct(), model))
        scores = materialize(
            examples.join(predictions, "words").drop("words"), "scores"
        )
    run_folder.add_text(
        "measures.json", json.dumps(_error_rates(scores, majority_class), indent=2)
    )
    return scores.withColumnRenamed("label", "division")


def activity_from_name_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each named site's division, to find sites excluded from a plan by activity code."""
    sites = Registry.from_parquet(spark, data_dir).sites
    return predict_divisions(
        sites, resolve_output_dir(spark, "activity-model", output_dir)
    )


def _fit(
    examples: DataFrame, model: Folder, smoothing: float, checkpoint: CheckpointFn
) -> str:
    """Fit and save the log priors and per-word log likelihoods; return the majority class."""
    count_exprs = F.count("*").alias("names"), F.sum(F.size("words")).alias("words")
    # Safe to collect: divisions are two-digit codes, so there are at most 100 rows.
    class_stats = examples.groupBy("label").agg(*count_exprs).collect()
    if not class_stats:
        raise ValueError("there are no labelled training rows to learn from")
    class_stats.sort(key=lambda row: (-row.names, row.label))
    word_counts = checkpoint(
        examples.select(F.explode("words").alias("word"), "label")
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "counts"
            )
        )
    )
    total_pseudocount = smoothing * word_counts.count()

    def log_likelihood(label: Column, total: Column) -> Column:
        return F.log((F.coalesce(F.col("counts")[label], F.lit(0)) + smoothing) / total)

    labels = [row.label for row in class_stats]
    smoothed_totals = [row.words + total_pseudocount for row in class_stats]
    log_likelihoods = F.zip_with(F.lit(labels), F.lit(smoothed_totals), log_likelihood)
    word_counts.select("word", log_likelihoods.alias("likelihoods")).write.parquet(
        f"{model.uri}/words"
    )
    model.add_text(
        "priors.json",
        json.dumps({row.label: math.log(row.names) for row in class_stats}),
    )
    return labels[0]


def _classify(tokenized_names: DataFrame, model: Folder) -> DataFrame:
    """Add ``predicted_division`` and ``confidence`` to distinct ``words`` arrays."""
    log_priors = json.loads(model.read_text("priors.json"))
    word_likelihoods = tokenized_names.sparkSession.read.parquet(f"{model.uri}/words")
    joint_log_likelihoods = F.aggregate(
        F.sort_array(F.collect_list("likelihoods")),
        F.lit(list(log_priors.values())),
        lambda acc, log_likelihoods: F.zip_with(
            acc, log_likelihoods, lambda a, b: a + b
        ),
    )
    argmax_index = F.array_position("sums", F.col("best")).cast("int")
    softmax_denominator = F.aggregate(
        "sums", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )
    return (
        tokenized_names.withColumn("word", F.explode("words"))
        .join(word_likelihoods, "word", "left")
        .groupBy("words")
        .agg(joint_log_likelihoods.alias("sums"))
        .withColumn("best", F.array_max("sums"))
        .select(
            "words",
            F.element_at(F.lit(list(log_priors)), argmax_index).alias(
                "predicted_division"
            ),
            (1 / softmax_denominator).alias("confidence"),
        )
    )


def _error_rates(scores: DataFrame, majority_class: str) -> dict:
    """Compute the test error rates of the model and a majority-class baseline."""
    label = F.col("label")
    metrics = filter_labelled(scores, TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg((label != F.col("predicted_division")).cast("int")).alias("error_rate"),
        F.avg((label != majority_class).cast("int")).alias("baseline_error_rate"),
    )
    return metrics.first().asDict()
