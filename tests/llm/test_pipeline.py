import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from siteroll.llm.corpus import read_table, resolve_tokenizer_path
from siteroll.llm.pieces import DEFAULT_MODEL
from siteroll.storage.tables import StoredTable
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from tests.llm.test_near_dedup import brute_force_near_dedup

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    encoded = collect_sorted(
        corpus_pipeline.run(spark, sample_dir, tmp_path), "doc_id", "ids"
    )
    docs = read_table(spark, sample_dir, "documents")
    tables = [
        docs,
        *(StoredTable(spark, f"{tmp_path}/{name}").read() for name in STAGES),
    ][:-1]
    assert all(table.dtypes == docs.dtypes for table in tables)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        dict(collect_sorted(t, "doc_id", "text")) for t in tables
    )

    labels = collect_sorted(
        read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum((doc_id in filtered) == label for doc_id, label in labels) >= 0.97 * len(
        labels
    )
    assert exact_deduped.keys() == set(
        {text: doc_id for doc_id, text in filtered.items()}.values()
    )
    assert list(near_deduped) == [
        row[0] for row in brute_force_near_dedup(exact_deduped, 5) if row[3]
    ]
    assert (
        raw.items()
        > filtered.items()
        > exact_deduped.items()
        > near_deduped.items()
        > mixed.items()
    )
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(DEFAULT_MODEL))
    assert encoded == [
        (doc_id, reference.encode(text)) for doc_id, text in mixed.items()
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(spark, sample_dir, tmp_path).count() == len(encoded)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("exact_dedup", [1, 6, 6, -(2**63)]),
        ("near_dedup", [5, 6, 7, 2**63 - 1]),
        ("source_mixing", []),
        ("sentencepiece", []),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(spark, sample_dir, name, dropped):
    retained_rows = collect_sorted(
        STAGES[name](spark, documents(spark, EDGE_CASE_ROWS), sample_dir), "doc_id"
    )
    assert sort_rows([*retained_rows, *zip(dropped)]) == sort_rows(zip(EDGE_CASE_IDS))


def test_quality_classifier_does_not_modify_edge_case_rows(spark, sample_dir):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert set(
        collect_sorted(STAGES["quality_classifier"](spark, docs, sample_dir))
    ) <= set(collect_sorted(docs))


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name):
    assert STAGES[name](spark, documents(spark, []), sample_dir).isEmpty()
