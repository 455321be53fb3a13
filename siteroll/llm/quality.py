"""A multiple-instance quality classifier that learns passage weights from document labels.

Each document is a bag of passages. An ``AttentionNetwork`` is trained on a bounded sample of
labelled documents, then scores all passages of all documents map-side, without a shuffle. Attention
pooling keeps a low-quality section from being averaged away by the rest of a long text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.llm.attention import AttentionNetwork
from siteroll.llm.corpus import read_table, select_texts, text_or_empty
from siteroll.llm.passage_features import FEATURE_COUNT, extract_passage_features
from siteroll.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from siteroll.storage.scratch import scratch_tables

QUALITY_THRESHOLD = 0.7
# Logit magnitude of the constant model used when the sample has fewer than two classes.
_CERTAIN = 10.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_passages: int = 150_000,
    epochs: int = 8,
    seed: int = 0,
) -> AttentionNetwork:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    Labelled documents are sampled whole, in ascending hash order, up to ``max_documents`` documents
    and ``max_passages`` passages in total. Null labels, conflicting labels and labels without a
    matching document are ignored. If all labels are 0, the model rejects every text; if no label
    is 0, it accepts every text.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    )
    sampled_labels = F.broadcast(valid_labels.orderBy("draw").limit(max_documents))
    with scratch_tables(docs.sparkSession, "quality-sample") as save:
        schema = "draw long, label double, size long, features binary"
        bags = save(
            select_texts(docs)
            .join(sampled_labels, "doc_id")
            .mapInArrow(_build_feature_bags, schema)
        )
        sample = _collect_within_budget(bags, max_passages)
    targets = sample["label"].to_numpy()
    if targets.all() or not targets.any():
        return AttentionNetwork.untrained(
            FEATURE_COUNT, _CERTAIN if targets.all() else -_CERTAIN
        )
    features = np.concatenate(
        [np.frombuffer(f.as_buffer(), "<f2") for f in sample["features"]]
    )
    bag_sizes = sample["size"].to_numpy()
    return AttentionNetwork.fit(
        features.reshape(-1, FEATURE_COUNT), bag_sizes, targets, epochs, seed
    )


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score`` and per-passage ``attention`` weights.

    The score is between 0 and 1 and depends only on the text, which is never truncated. Null text
    is treated as empty text, which counts as one passage with no words. Rows are processed
    independently, so ``doc_id`` may be null or duplicated. Other columns are ignored regardless of
    name, and empty input produces empty output.
    """
    schema = "doc_id long, score double, attention array<double>"
    return select_texts(docs).mapInArrow(partial(_score_batches, model=model), schema)


def filter_by_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_quality`` score meets ``threshold``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        scores = [
            model.forward(*extract_passage_features(batch["text"])).score
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.filter(score(text_or_empty()) >= threshold)


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_from_data_dir(spark: SparkSession, data_dir: str) -> AttentionNetwork:
    """Train a model on the documents and labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    model = fit_from_data_dir(spark, data_dir)
    return score_quality(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _collect_within_budget(bags: DataFrame, max_passages: int) -> pa.Table:
    """Collect one bag per document in hash order, skipping any that exceed the remaining budget."""
    selected_keys = []
    for sample_key, size in sorted(bags.groupBy("draw").min("size").collect()):
        if size <= max_passages:
            selected_keys.append(sample_key)
            max_passages -= size
    keys_df = bags.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    smallest_bag = F.min(F.struct("size", "features", "label")).alias("bag")
    sample = bags.join(F.broadcast(keys_df), "draw").groupBy("draw").agg(smallest_bag)
    return sample.select("draw", "bag.*").toArrow().sort_by("draw")


def _build_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        features, bag_sizes = extract_passage_features(batch["text"])
        packed = features.astype("<f2", order="C").ravel().view(np.uint8)
        bags = {
            "size": bag_sizes,
            "features": to_binary_array(
                packed, 2 * FEATURE_COUNT * lengths_to_offsets(bag_sizes)
            ),
        }
        yield pa.record_batch({"draw": batch["draw"], "label": batch["label"], **bags})


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: AttentionNetwork
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        features, bag_sizes = extract_passage_features(batch["text"])
        output = model.forward(features, bag_sizes)
        score_columns = {
            "score": output.score,
            "attention": to_list_array(output.attention, lengths_to_offsets(bag_sizes)),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **score_columns})
