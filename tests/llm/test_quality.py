from random import Random

import numpy as np
import pytest

from siteroll.llm.attention import AttentionNetwork
from siteroll.llm.corpus import read_table
from siteroll.llm.quality import (
    fit_quality,
    is_held_out,
    filter_by_quality,
    quality_scores,
    score_quality,
)
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, make_text

# Synthetic, deliberately low-quality text.
SPAM_TEXT = "BUY!! NOW!! $$$ " * 21


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on texts where a single spam passage determines the low-quality label."""
    rng, rows = Random(1), []
    for doc_id in range(100, 400):
        prefix = make_text(doc_id, rng.randrange(400))
        suffix = make_text(doc_id + 500, 200)
        rows.append((doc_id, f"{prefix} {SPAM_TEXT * (doc_id % 2)} {suffix}"))
    edge_case_labels = [(1, None), (None, 0), (6, 1), (7, 0), (7, 1), (8, 1), (999, 0)]
    labels_df = make_labels_df(
        spark, [*((doc_id, 1 - doc_id % 2) for doc_id, _ in rows), *edge_case_labels]
    )
    return fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, max_passages=2000
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(5)
    network.weights["score"] = rng.normal(size=network.weights["score"].shape)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(network.forward(features, sizes).score - 1 + labels)
        ).mean()

    for name, gradient in network.gradients(features, sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = quality_scores(spark, sample_dir)
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.95 * len(held_out)
        > 50
    )

    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = dict(
        quality_scores(spark, tmp_path).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect())
    )


def test_attention_detects_spam_passage_at_end_of_long_text(spark, model):
    text = make_text(9, 1280)
    clean, spam = collect_sorted(
        score_quality(documents(spark, [(1, text), (2, f"{text} {SPAM_TEXT}")]), model)
    )
    assert clean[1] > 0.7 > spam[1]
    assert np.argmax(spam[2]) == len(spam[2]) - 1 and sum(spam[2]) == pytest.approx(1)


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted(score_quality(docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == pytest.approx(dict(scores)[2])
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        [doc_id] for doc_id, score in scores if score >= 0.7
    )


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_empty_or_single_class_labels_give_constant_prediction(spark, labels, kept):
    docs = documents(spark, [(1, "one"), (2, "two")])
    assert (
        filter_by_quality(
            docs, fit_quality(docs, make_labels_df(spark, labels))
        ).count()
        == kept
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
