from random import Random

import pyarrow as pa
import pytest

from siteroll.llm import passages as passage_search
from siteroll.llm import seeds
from siteroll.llm.chaining import GAP_COST, Anchor, find_collinear_chains
from siteroll.llm.passages import (
    MatchCriteria,
    remove_passages,
    find_passages,
    repeated_passages,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    make_text,
    load_sample_texts,
)


def is_within_edit_distance(a: list, b: list, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most ``max_edits`` using banded dynamic programming."""
    row = {j: j for j in range(min(max_edits, len(b)) + 1)}
    for i, word in enumerate(a, 1):
        prev_row, row = row, {}
        for j in range(max(i - max_edits, 0), min(i + max_edits, len(b)) + 1):
            substitution_cost = prev_row.get(j - 1, max_edits) + (
                j == 0 or word != b[j - 1]
            )
            row[j] = min(
                substitution_cost,
                prev_row.get(j, max_edits) + 1,
                row.get(j - 1, max_edits) + 1,
            )
    return row.get(len(b), max_edits + 1) <= max_edits


def assert_sound_and_complete(passages: list[tuple], texts: dict[int, str]) -> None:
    words_by_doc = {
        doc_id: split_ascii_words(text) for doc_id, text in sorted(texts.items())
    }
    covered = {doc_id: [False] * len(words) for doc_id, words in words_by_doc.items()}
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        copy = words_by_doc[doc_id][start:end]
        source = words_by_doc[source_id][source_start:source_end]
        assert source_id < doc_id and min(len(copy), len(source)) >= 50
        assert edits <= 0.2 * max(len(copy), len(source)) and is_within_edit_distance(
            copy, source, edits
        )
        covered[doc_id][start:end] = [True] * len(copy)
    first_doc_by_shingle = {}
    for doc_id, words in words_by_doc.items():
        for pos in range(len(words) - 49):
            if (
                first_doc_by_shingle.setdefault(
                    hash(tuple(words[pos : pos + 50])), doc_id
                )
                != doc_id
            ):
                assert (
                    sum(covered[doc_id][pos : pos + 50])
                    >= MatchCriteria().context_words
                )


def chain_score(chain: list[Anchor]) -> float:
    span = sum(chain[-1][:2]) - sum(chain[0][:2])
    gap_words = span - 2 * sum(anchor.words for anchor in chain[:-1])
    return sum(anchor.words for anchor in chain) - GAP_COST * gap_words


@pytest.mark.parametrize("seed", range(30))
def test_best_chain_matches_quadratic_search(seed):
    rng = Random(seed)
    anchors = [
        Anchor(20 * n, rng.randrange(400), rng.randint(8, 20)) for n in range(40)
    ]
    best_ending_at = []
    for anchor in anchors:
        predecessors = [
            c
            for c in best_ending_at
            if c[-1].source_at + c[-1].words - 8 < anchor.source_at
        ]
        best_ending_at.append(
            max(([*chain, anchor] for chain in [[], *predecessors]), key=chain_score)
        )
    chains = list(find_collinear_chains(anchors, 8))
    assert chain_score(chains[0]) == pytest.approx(
        max(map(chain_score, best_ending_at))
    )
    assert sorted(sum(chains, [])) == anchors


def test_repeated_passages_is_sound_and_complete(spark, sample_dir):
    passages = collect_sorted(repeated_passages(spark, sample_dir))
    assert len(passages) > 50
    assert_sound_and_complete(passages, load_sample_texts(sample_dir))


def test_handles_edits_gaps_and_edge_case_rows(spark):
    words = make_text(9, 300).split()
    edited_words = [*words[:40], "new", *words[41:90], *words[93:150]]
    edited_words += [*make_text(10, 25).split(), *words[150:]]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{make_text(11, 30)} {' '.join(words)}"),
        (
            21,
            f" {make_text(12, 10)}\n{' '.join(edited_words).replace('an', 'AN')}\n{make_text(13, 10)}",
        ),
        (22, " ".join([*words[200:260], make_text(14, 30), *words[10:70]])),
        (23, " ".join([make_text(15, 30), *words[100:149], make_text(16, 30)])),
        (24, f"{make_text(17, 60)} {make_text(17, 60)}"),
        (25, make_text(2, 150_000)),
    ]
    docs = documents(spark, rows)
    passages_df = find_passages(docs)
    assert collect_sorted(passages_df) == [
        (7, 0, 120, 6, 0, 120, 0),
        (21, 10, 332, 20, 30, 330, 29),
        (22, 0, 60, 20, 230, 290, 0),
        (22, 90, 150, 20, 40, 100, 0),
        (25, 0, 150_000, 8, 0, 150_000, 0),
        (2**63 - 1, 0, 80, -(2**63), 0, 80, 0),
    ]
    deduped_df = remove_passages(docs, passages_df)
    changed_rows = set(collect_sorted(deduped_df, "doc_id", "text")) - set(rows)
    assert deduped_df.columns == docs.columns and deduped_df.count() == len(rows)
    assert dict(changed_rows) == {
        **dict.fromkeys([7, 25, 2**63 - 1], ""),
        21: f" {make_text(12, 10)}\n{make_text(13, 10)}",
        22: f"{make_text(14, 30)} ",
    }


def test_earlier_fragments_and_frequent_passages_do_not_mask_matches(spark):
    words = make_text(1, 56).split()
    texts = [
        f"{' '.join(words[pos : pos + 40])} {make_text(100 + pos, 30)}"
        for pos in (8, 0, 16)
    ]
    texts += [
        f"{make_text(200 + n, 20)} {' '.join(words)} {make_text(1200 + n, 20)}"
        for n in range(700)
    ]
    texts += [f"{'la ' * count}{make_text(count, 60)}" for count in (20, 45, 55, 300)]
    texts += [
        f"{'to be or ' * count}{make_text(count + 1, 60)}" for count in (10, 18, 90)
    ]
    passages = collect_sorted(find_passages(documents(spark, list(enumerate(texts)))))
    assert {row[0] for row in passages} == {*range(4, 703), 706, 709}
    assert_sound_and_complete(passages, dict(enumerate(texts)))


def test_finds_passages_regardless_of_edit_positions(spark):
    # Synthetic passages with deliberate edits at random or evenly spaced positions.
    rng, texts = Random(0), []
    cases = [
        (length, rng.sample(range(1, length - 1), length * percent // 100))
        for length in (50, 60, 80, 100)
        for percent in (5, 10, 15, 20)
        for _ in range(20)
    ]
    cases += [(50, range(3, 49, 5)), (60, range(4, 59, 5)), (100, range(7, 99, 8))]
    for case_id, (length, edit_positions) in enumerate(cases):
        words = make_text(case_id, length).split()
        edited_words = [
            f"edit{case_id}x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        for passage in (words, edited_words):
            seed = 1000 + 2 * len(texts)
            texts.append(
                " ".join([make_text(seed, 30), *passage, make_text(seed + 1, 30)])
            )
    passages = collect_sorted(find_passages(documents(spark, list(enumerate(texts)))))
    assert {(row[0], row[3]) for row in passages} == {
        (n + 1, n) for n in range(0, len(texts), 2)
    }
    assert_sound_and_complete(passages, dict(enumerate(texts)))


def test_earlier_fragments_do_not_mask_edited_duplicates(spark):
    # Synthetic passages with deliberate edits. With 100 copies of each fragment, all their seeds are frequent.
    texts, expected = [], []
    changes = [{35: ["new"]}, {35: []}, {35: ["two", "more"]}]
    cases = [
        (fragment_copies, change) for fragment_copies in (1, 100) for change in changes
    ]
    cases.append((1, dict.fromkeys(range(6, 64, 6), ["new"])))
    for case_id, (fragment_copies, change) in enumerate(cases):
        words = make_text(case_id, 70).split()
        edited_words = [
            new_word
            for pos, word in enumerate(words)
            for new_word in change.get(pos, [word])
        ]
        texts += [*[words[:45], words[25:]] * fragment_copies, words, edited_words]
        edits = sum(max(len(replacement), 1) for replacement in change.values())
        expected.append(
            (len(texts) - 1, 0, len(edited_words), len(texts) - 2, 0, 70, edits)
        )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    assert collect_sorted(find_passages(docs)) == expected


def test_text_sharing_only_endpoints_does_not_mask_passage(spark):
    words = make_text(1, 50).split()
    texts = [words[:30], words[20:]] * 100
    texts += [[*words[:10], *make_text(2, 30).split(), *words[40:]]]
    texts += [texts[-1], words, [*words[:25], "new", *words[26:]]]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    assert collect_sorted(find_passages(docs)) == [
        (n + 1, 0, 50, n, 0, 50, n > 200) for n in (200, 202)
    ]


def test_repeated_word_runs_do_not_cause_join_explosion(spark, monkeypatch):
    # Synthetic noise. The later runs are too short to form a passage, so they never resolve to a source document.
    texts = [f"{make_text(n, 20)} {'la ' * 200}" for n in range(30)]
    texts += [
        " ".join([*(f"w{n}x{pos}" for pos in range(30)), *["la"] * 45])
        for n in range(30)
    ]
    original_join = passage_search.salted_join
    join_row_counts = []

    def spy_join(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        assert join_row_counts[-1] < 20 * len(texts)
        return joined_df

    monkeypatch.setattr(passage_search, "salted_join", spy_join)
    passages = collect_sorted(find_passages(documents(spark, list(enumerate(texts)))))
    assert len(join_row_counts) == 2 and {row[0] for row in passages} == set(
        range(1, 30)
    )
    assert_sound_and_complete(passages, dict(enumerate(texts)))


def test_shared_header_and_footer_do_not_trigger_all_pairs_alignment(
    spark, monkeypatch
):
    # Synthetic pages share a header and footer. Each has a distinct body that also appears in another document.
    bodies = [make_text(n, 30) for n in range(80)]
    texts = [f"{body} {make_text(100 + n, 30)}" for n, body in enumerate(bodies)]
    texts += [f"{make_text(200, 10)} {body} {make_text(201, 10)}" for body in bodies]
    original_align = passage_search._aligned
    pair_counts = []

    def spy_align(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_align(pairs_df, *args)

    monkeypatch.setattr(passage_search, "_aligned", spy_align)
    assert find_passages(documents(spark, list(enumerate(texts)))).isEmpty()
    assert pair_counts[-1] < len(texts)


def monitor_arrow_batches(spark, monkeypatch, max_batch_bytes: int):
    """Fail on Arrow batches above ``max_batch_bytes`` and return an accumulator of bytes sent to Python."""
    dataframe_cls = type(spark.range(0))
    bytes_received = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            bytes_received.add(batch.nbytes)
            yield batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return bytes_received


def test_frequently_quoted_text_is_not_replicated_per_quote(spark, monkeypatch):
    words = [f"w{pos}" for pos in range(20_000)]
    starts = dict(enumerate(range(0, 18_000, 15), 1))
    quotes = [
        (doc_id, " ".join(words[start : start + 60]))
        for doc_id, start in starts.items()
    ]
    rows = [(0, " ".join(words)), *quotes]
    bytes_received = monitor_arrow_batches(spark, monkeypatch, 8 << 20)
    passages = collect_sorted(find_passages(documents(spark, rows)))
    assert passages == [
        (doc_id, 0, 60, 0, start, start + 60, 0) for doc_id, start in starts.items()
    ]
    assert 0 < bytes_received.value < 10 * sum(len(text) for _, text in rows)


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "48m"})
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 100000) AS text"
    )
    bytes_received = monitor_arrow_batches(spark, monkeypatch, 8 << 20)
    assert find_passages(docs).isEmpty()
    assert bytes_received.value >= 200 * 100_000 and spark.conf.get(config_key) == "48m"


def test_endpoint_batch_size_is_bounded_for_long_duplicates():
    run_type = pa.struct(
        [(name, pa.int64()) for name in ("at", "words", "source_id", "source_at")]
    )
    runs = pa.array([[(0, 5_000, 0, 0)]] * 200, pa.list_(run_type))
    input_batch = pa.record_batch({"doc_id": list(range(200)), "runs": runs})
    batches = list(
        passage_search._build_endpoint_batches(
            iter([input_batch]), MatchCriteria(), only_open=False
        )
    )
    assert sum(map(len, batches)) == 200 * (5_000 - 49)
    assert max(batch.nbytes for batch in batches) < 2 << 20


def test_each_seed_bucket_runs_in_separate_task(spark, monkeypatch):
    text = " ".join(f"w{pos:03}" for pos in range(1_000))
    original_first_places = seeds._first_places
    single_bucket_tasks = spark.sparkContext.accumulator(0)

    def spy_first_places(batches, buckets):
        batch_list = list(batches)
        single_bucket_tasks.add(
            int(len(pa.Table.from_batches(batch_list)["bucket"].unique()) == 1)
        )
        return original_first_places(iter(batch_list), buckets)

    monkeypatch.setattr(seeds, "_first_places", spy_first_places)
    monkeypatch.setattr(seeds, "BUCKET_BYTES", 1_000)
    texts_df = documents(spark, [(1, text), (2, text)]).select("doc_id", "text")
    runs_df = seeds.find_shared_runs(texts_df, 4, 50)
    assert collect_sorted(runs_df) == [
        (doc_id, 0, 1, 0, 1_000, False) for doc_id in (1, 2)
    ]
    assert single_bucket_tasks.value == 9


def test_empty_input_returns_no_rows(spark):
    assert find_passages(documents(spark, [])).isEmpty()
