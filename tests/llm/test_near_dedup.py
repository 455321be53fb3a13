from itertools import combinations

import numpy as np
import pytest

from siteroll.llm import near_dedup
from siteroll.llm.chosen_path import (
    MAX_STEPS,
    TOKEN_DTYPE,
    SKETCH_SIZE,
    JaccardSimilarity,
    parity_map,
)
from siteroll.llm.near_dedup import near_duplicates, similarity_classes
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    replace_words,
    make_text,
    load_sample_texts,
)


def brute_force_near_dedup(texts: dict[int, str], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_ascii_words(text)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_words])) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0:
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                merged = components[id_a] | components[id_b]
                components |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in sorted(texts)
    ]


def test_near_duplicates_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(load_sample_texts(sample_dir), 2)
    assert collect_sorted(near_duplicates(spark, sample_dir)) == expected


def test_pairs_at_threshold_meet_target_recall_at_max_depth():
    similarity = JaccardSimilarity(recall=0.95)
    rng = np.random.default_rng(1)
    hits = 0
    for seed in range(400):
        elements = rng.integers(2**63, size=100).astype(np.uint64)
        sketches = similarity.sketches([elements[:90], elements[10:]])
        roots = JaccardSimilarity(recall=0.95, seed=seed).roots()
        nodes = np.tile(roots, 2)
        rows = np.repeat([0, 1], len(roots))
        for _ in range(MAX_STEPS):
            nodes, rows = similarity.descend(nodes, rows, sketches)
        hits += bool(set(nodes[rows == 0]) & set(nodes[rows == 1]))
    assert hits >= 0.92 * 400


def test_skewed_nodes_preserve_connected_components(spark):
    """Cover near duplicates, variants just below the threshold, a shared passage and a long transitive chain."""
    base_text = make_text(1, 200)
    passage = make_text(2, 120)
    chain_words = make_text(3, 700).split()
    texts = [replace_words(base_text, seed, 1 + seed % 18) for seed in range(300)]
    texts += [
        replace_words(text, 1000 + seed, 2) for seed, text in enumerate(texts[17::18])
    ]
    texts += [
        f"{passage} {make_text(100 + seed // 2, 40)} {seed}" for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    texts = dict(enumerate([*texts, *[base_text] * 200]))
    docs = documents(spark, list(texts.items()))
    components_df = similarity_classes(
        docs, JaccardSimilarity(shingle_words=2), leaf_weight=12_000
    )
    assert collect_sorted(components_df) == brute_force_near_dedup(texts, 2)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = make_text(5, 105).split()
    rows = [*EDGE_CASE_ROWS, (20, replace_words(make_text(2, 150_000), 1, 500))]
    rows += [
        (30, " ".join(words[:84])),
        (31, " ".join(words[:104])),
        (32, " ".join(words[21:])),
    ]
    expected = brute_force_near_dedup(
        {doc_id: text for doc_id, text in rows if doc_id}, 5
    )
    assert [row[2] for row in expected if row[0] in (30, 31, 32)] == [30, 30, 32]
    duplicate_id_row = (6, 116, 6, True)
    null_id_row = (None, 76, None, True)
    actual = collect_sorted(similarity_classes(documents(spark, rows)))
    assert actual == [*sorted([*expected, duplicate_id_row]), null_id_row]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        JaccardSimilarity(threshold=0)


def test_trees_with_shared_sketch_meet_target_recall():
    rng = np.random.default_rng(0)
    misses = 0
    num_pairs = 50
    num_seeds = 400
    for seed in range(num_seeds):
        similarity = JaccardSimilarity(seed=seed)
        sketches = np.repeat(
            rng.integers(2**16, size=(num_pairs, SKETCH_SIZE), dtype=TOKEN_DTYPE), 2, 0
        )
        sketches[1::2] += rng.random((num_pairs, SKETCH_SIZE)) >= similarity.threshold
        roots = similarity.roots()
        nodes = np.tile(roots, 2 * num_pairs)
        rows = np.repeat(np.arange(2 * num_pairs), len(roots))
        for _ in range(MAX_STEPS):
            nodes, rows = similarity.descend(nodes, rows, sketches)
        node_keys = nodes + rows // 2
        is_second = rows % 2 == 1
        misses += num_pairs - len(
            set(rows[is_second][np.isin(node_keys[is_second], node_keys[~is_second])])
        )
    allowed_misses = num_pairs * num_seeds * (1 - JaccardSimilarity().recall)
    assert misses <= allowed_misses + 3 * allowed_misses**0.5


def test_below_threshold_cluster_avoids_repeated_descent_and_full_set_fetches(
    spark, monkeypatch
):
    # Synthetic copies with deliberate edits: all but the last two have a similarity of about 0.7.
    texts = [replace_words(make_text(1, 300), seed, 15) for seed in range(1500)]
    texts.append(replace_words(texts[-1], 1500, 1))
    original_descend = near_dedup._descend
    original_fetch = near_dedup._SimilarityJoin._with_full_sets
    descended_count = spark.sparkContext.accumulator(0)
    fetched_counts = []

    def spy_descend(batches, similarity):
        for batch in batches:
            descended_count.add(len(batch))
            yield from original_descend([batch], similarity)

    def spy_fetch(join, candidates_df):
        fetched_counts.append(candidates_df.count())
        return original_fetch(join, candidates_df)

    monkeypatch.setattr(near_dedup, "_descend", spy_descend)
    monkeypatch.setattr(near_dedup._SimilarityJoin, "_with_full_sets", spy_fetch)
    docs = documents(spark, list(enumerate(texts)))
    components_df = similarity_classes(docs, JaccardSimilarity(shingle_words=2))
    assert collect_sorted(
        components_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(1500, 1499)]
    assert descended_count.value < 2.5 * len(texts)
    assert sum(fetched_counts) < len(texts) / 10


@pytest.mark.parametrize("ninth", [1, 4, 7, 15, 57, 500])
def test_parity_filter_keeps_pairs_at_threshold_for_any_width(ninth):
    rng = np.random.default_rng(ninth)
    sketches = np.zeros((2, SKETCH_SIZE), TOKEN_DTYPE)
    for _ in range(50):
        union = rng.integers(2**64, size=10 * ninth, dtype=np.uint64)
        for sets in ([union[ninth:], union[:-ninth]], [union[2 * ninth :], union]):
            sizes = np.array(list(map(len, sets)))
            parities = list(map(parity_map, sets))
            groups = JaccardSimilarity().suspect_groups(
                np.arange(2), sizes, sketches, parities
            )
            assert [rows.tolist() for rows in groups] == [[0, 1]]
